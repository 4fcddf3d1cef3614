"""Personal data and secrets against plain regexes. All values are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from ledgerhawk.llm.pii import KINDS, find_personal_data, personal_spans
from ledgerhawk.llm.secrets import RULES, find_secrets, trigram_query

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
ADDRESS = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([ -]?[0-9])+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def luhn(text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits)) % 10 == 0


def plain_personal(text: str) -> list[tuple]:
    count = lambda m: sum(c.isdigit() for c in m[0])
    found = [("email", *m.span()) for m in re.finditer(EMAIL, text)]
    found += [("ip", *m.span()) for m in re.finditer(ADDRESS, text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(CARD, text) if 13 <= count(m) <= 19 and luhn(m[0])]
    return found + [("phone", *m.span()) for m in re.finditer(PHONE, text) if 9 <= count(m) <= 15]


def plain_secrets(text: str) -> list[tuple]:
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def noise(seed: int, pieces: list[str], n: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(pieces) for _ in range(n))


PERSONAL = ["@", "+", ".", "-", " ", "(", ")", "a", "b.c", "x@y.de", "1", "25", "255", "4111 1111 1111 1111", "é", "+49 30 1234567",
            "10.0.0.1", "\n", "_", "%", "://", "\U0001f600"]
SECRETS = ["password", "Token", "API_KEY", "apikey", "=", ": ", "\"", "'", " ", "ab", "abcdef", "0123456789abcdef", "AKIA", "QWERTY12",
           "é", "\n", "/", "secret=tok", "\U0001f600", "passwd:"]


def test_personal_data_equals_plain_regexes():
    for seed in range(6000):
        text = noise(seed, PERSONAL, seed % 30)
        assert [s for s in personal_spans(text) if s[0] in KINDS[:4]] == plain_personal(text), text


def test_added_kinds():
    text = "see ftp://bob:pw@host.example/x, IBAN DE89 3704 0044 0532 0130 00; account no. 12345678, SSN 123-45-6789"
    assert {kind: text[a:b] for kind, a, b in personal_spans(text)} == {
        "email": "pw@host.example", "login": "bob:pw", "iban": "DE89 3704 0044 0532 0130 00", "account": "12345678",
        "ssn": "123-45-6789"}


def test_odd_rows_have_defined_results(odd_docs, no_docs):
    for scan in (find_personal_data, find_secrets):
        rows = scan(odd_docs).collect()
        assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in odd_docs.collect())
        assert all(r.spans is not None for r in rows)
        assert scan(no_docs).count() == 0


def test_secrets_equal_plain_regexes(spark):
    texts = {i: noise(i, SECRETS, i % 25) for i in range(3000)}
    found = find_secrets(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    ranks = {kind: i for i, kind in enumerate(RULES)}
    assert len(found) == len(texts)
    for row in found:
        own = [(s.start, ranks[s.kind], s.end) for s in row.spans if ranks[s.kind] < 3]
        assert own == plain_secrets(texts[row.doc_id]), texts[row.doc_id]


def test_trigram_queries():
    assert trigram_query("AKIA[A-Z]+") == [["aki", "kia"]]
    assert trigram_query("(?:cat|horse)s?") == [["cat"], ["hor", "ors", "rse"]]
    assert trigram_query("[0-9a-f]{24,}") == []
    assert trigram_query("ab?cde") == [["cde"]]
