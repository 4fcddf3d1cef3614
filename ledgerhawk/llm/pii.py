"""Personal data: anchors found by one automaton, expanded by local parsers.

An Aho-Corasick automaton walks each text once and stops at characters and
words that every item of personal data must hold: at-signs, plus signs,
digits, URL schemes and identifier cues such as ``IBAN``. At each stop a
parser expands to the item's boundaries and validates it.

Kinds: ``email``, ``ip`` (four parts of at most 255), ``card`` (13 to 19
digits, Luhn), ``phone`` (international, 9 to 15 digits), ``login`` (user part
of a URL), ``iban`` (checksum), ``ssn`` and ``account`` (digits after a cue).
Matches of one kind never overlap; spans of different kinds may.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "login", "iban", "ssn", "account"]
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://([A-Za-z0-9._~%!$&'*+,;=-]+(?::[^\s/@]*)?)@[A-Za-z0-9]")
IBAN = re.compile(r"[ \t:#.=]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
SSN = re.compile(r"[ \t:#.=]*([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])")
ACCOUNT = re.compile(r"(?: ?(?:number|no|nr|id))?[ \t:#.=]*([0-9]{6,17})(?![0-9])", re.IGNORECASE)
CUES = {"iban": IBAN, "ssn": SSN, "account": ACCOUNT, "acct": ACCOUNT}


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in ("@", "+", "://", *"0123456789"):
        found.add_word(sign, sign)
    for cue in CUES:
        for spelling in (cue, cue.upper(), cue.capitalize()):
            found.add_word(spelling, cue)
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _iban(value: str) -> bool:
    value = value.replace(" ", "")
    return 15 <= len(value) <= 34 and int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Spans of one text by kind, then start; offsets in code points, end exclusive."""
    text = text or ""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)  # by kind, where the last match ended

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            found[kind].append((start, end))

    for last, sign in _anchors().iter(text):
        if sign.isdigit():
            if last >= free["ip"]:
                chain = DOTTED.match(text, last)
                parts = chain[0].split(".")
                for i in range(0, len(parts) - 3, 4):
                    start = free["ip"] if i else last
                    start += bool(i)  # the dot between two addresses
                    four = parts[i:i + 4]
                    take("ip", start, start + sum(map(len, four)) + 3, all(map(_small, four)))
                free["ip"] = chain.end()
            if last >= free["card"]:
                card = CARD.match(text, last)
                if card:
                    digits = card[0].replace(" ", "").replace("-", "")
                    take("card", last, card.end(), 13 <= len(digits) <= 19 and _luhn(digits))
        elif sign == "@":
            domain = DOMAIN.match(text, last + 1)
            start = last
            while domain and start > free["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if domain and start < last:
                take("email", start, domain.end(), True)
        elif sign == "+":
            phone = PHONE.match(text, last) if last >= free["phone"] else None
            if phone:
                take("phone", last, phone.end(), 9 <= sum(c.isdigit() for c in phone[0]) <= 15)
        elif sign == "://":
            login = LOGIN.match(text, last - 2)
            if login:
                take("login", *login.span(1), True)
        else:
            start = last + 1 - len(sign)
            value = CUES[sign].match(text, last + 1)
            kind = "account" if sign == "acct" else sign
            if value and not text[max(0, start - 1):start].isalnum() and value.start(1) >= free[kind]:
                take(kind, *value.span(1), kind != "iban" or _iban(value[1]))
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` its id and ``spans``, by kind as in ``KINDS`` and then start.

    Every row gives one row, repeated and null ids included. A null or empty
    text has no spans. Other columns are not read, so their names can't clash.
    """
    spans = F.udf(personal_spans, SPANS_TYPE, useArrow=True)
    return docs.select(F.col(id_col), spans(F.col(text_col)).alias("spans"))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
