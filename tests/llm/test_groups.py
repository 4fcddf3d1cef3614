"""Near copies, shared lines, benchmark leaks and quality counts against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerhawk.llm import decontaminate, line_dedup, quality_rules, simhash
from tests.llm.conftest import VOCABULARY, prose

BLANK = " \t\n\x0b\f\r"


def lower(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


def split_words(text: str | None) -> list[str]:
    for c in BLANK:
        text = (text or "").replace(c, " ")
    return [w for w in text.split(" ") if w]


def plain_mark(text: str | None, size: int) -> int:
    found = split_words(lower(text or ""))
    shingles = [" ".join(found[i:i + size]) for i in range(len(found) - size + 1)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in marks}
    for a in sorted(marks):
        for b in marks:
            if (marks[a] ^ marks[b]).bit_count() <= radius and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("tile_rows", [simhash.TILE_ROWS, 16])
def test_near_duplicate_groups(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile_rows)
    texts = {i: prose(i % 40, 90) + " " + VOCABULARY[i % 7] * (i % 5) for i in range(400)}
    texts |= {400: None, 401: "", 402: " \n", 403: "One", 404: "one", 405: "É b c d"}
    marks = {i: plain_mark(t, 3) for i, t in texts.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = simhash.near_duplicate_groups(docs, 3, 2).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == marks
    expected = plain_groups(marks, 2)
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert len(set(expected.values())) < 300


def test_long_chains_of_links_become_one_group(spark):
    marks = [(1 << i) - 1 for i in range(60)]
    pairs = spark.createDataFrame([(b, a) for a, b in zip(marks, marks[1:])], "high long, low long")
    assert {tuple(r) for r in simhash.components(pairs).collect()} == {(m, 0) for m in marks[1:]}


def test_odd_rows_in_groups(odd_docs, no_docs):
    rows = simhash.near_duplicate_groups(odd_docs, 3, 2).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in odd_docs.collect())
    assert {r.component_id for r in rows if r.doc_id in (0, 1, 2, 3)} == {0}
    assert simhash.near_duplicate_groups(no_docs, 3, 2).count() == 0


def test_shared_lines(spark, odd_docs, no_docs):
    shared = [prose(100 + i, 12) for i in range(6)]
    texts = {i: "\n".join([prose(i, 15), *(" " * (i % 3) + (s.upper() if i % 2 else s) + "\t" for n, s in enumerate(shared) if (i + n) % 4),
                           "short", "", shared[i % 6]]) for i in range(24)} | {30: None, 31: ""}
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(BLANK))
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    kept = {i: [x for x in (t or "").split("\n") if len(key(x)) < 40 or len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
            for i, t in texts.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("_lost_", F.lit(1))
    rows = line_dedup.drop_shared_lines(docs).collect()
    assert {r.doc_id: r.text for r in rows} == {i: "\n".join(x) for i, x in kept.items()}
    assert {r.doc_id: r._n_dropped for r in rows} == {i: len((texts[i] or "").split("\n")) - len(x) for i, x in kept.items()}
    assert sum(r._n_dropped for r in rows) > 50
    assert line_dedup.drop_shared_lines(odd_docs).count() == odd_docs.count()
    assert line_dedup.drop_shared_lines(no_docs).count() == 0


def test_leaks(spark, odd_docs, no_docs):
    items = [(i, prose(900 + i, 20 + i)) for i in range(12)] + [(50, "tiny item"), (51, None), (52, ""), (53, " ")]
    edited = " ".join("changed" if i == 0 else w for i, w in enumerate(items[3][1].split()))
    texts = {i: prose(i, 400) for i in range(20)}
    for i in range(12):
        texts[i] = f"{prose(i, 30 * i)} {items[i][1].upper()} {prose(50 + i, 100)}"
    texts |= {12: f"{prose(12, 100)} {edited} {prose(13, 9)}", 13: "a Tiny\nitem here", 14: None,
              15: " ".join(items[5][1].split()[:12])}
    query = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(docs, query).collect()}
    assert set(rows) == {(i, i) for i in range(12)} | {(12, 3), (13, 50)}
    assert all(r.similarity == 1 and r.start_word == 30 * r.doc_id for r in rows.values() if r.doc_id < 12)
    assert 0.8 <= rows[12, 3].similarity < 1
    assert decontaminate.find_leaks(odd_docs, query).count() == decontaminate.find_leaks(no_docs, query).count() == 0
    assert decontaminate.find_leaks(docs, query.limit(0)).count() == 0


def test_leaks_in_documents_shorter_than_the_item(spark):
    words = prose(900, 40).split()
    query = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    texts = {0: words[:-1], 1: words[1:], 2: words[4:], 3: words[:20], 4: words[:3]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    rows = {r.doc_id: r for r in decontaminate.find_leaks(docs, query).collect()}
    assert {i: (r.start_word, r.n_words) for i, r in rows.items()} == {0: (0, 39), 1: (0, 39), 2: (0, 36)}
    assert rows[0].similarity == rows[1].similarity == 35 / 36


def plain_counts(text: str | None) -> tuple:
    found = split_words(text)
    at = defaultdict(list)
    for i in range(len(found) - 7):
        at[tuple(found[i:i + 8])].append(i)
    again = {j for places in at.values() if len(places) > 1 for i in places for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if split_words(x)]
    return len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again)


def test_quality_counts(spark, odd_texts, no_docs):
    parts = [prose(i, 9) for i in range(5)]
    texts = {i: t for i, t in enumerate(odd_texts)} | {
        100 + i: "\n".join(parts[(i * k) % 5] + " #*" * (k % 3) for k in range(i % 9)) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    trusted = docs.where("doc_id % 2 = 0").select("doc_id")
    rows = quality_rules.judge(docs, trusted).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.kept and r.base_failed)
    assert quality_rules.judge(no_docs, trusted).count() == 0


def test_quality_likeness_tells_trusted_words(spark):
    good = [(i, prose(i, 80)) for i in range(60)]
    bad = [(100 + i, " ".join(f"{w}%%" for w in prose(i, 80).split())) for i in range(60)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    kept = {r.doc_id for r in quality_rules.judge(docs, docs.where("doc_id < 30").select("doc_id")).where("kept").collect()}
    assert kept == set(range(60))


def test_digest_of_kept_text(spark):
    row = line_dedup.drop_shared_lines(spark.createDataFrame([(1, "a\n\nb\n")], "doc_id long, text string")).select(
        F.sha2("text", 256)).first()
    assert row[0] == hashlib.sha256(b"a\n\nb\n").hexdigest()
