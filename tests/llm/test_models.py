"""Language identification, the quality model, packing and archives."""

from __future__ import annotations

import hashlib
import io
import os
import random
import zipfile
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerhawk.llm import language_id, packing, quality_model, warc
from tests.llm.conftest import prose


def test_languages_of_held_out_documents(spark, odd_docs, no_docs):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    docs = spark.read.parquet(f"{root}/sf0.01/documents.parquet")
    model = language_id.train(docs.where("doc_id % 3 != 1"))
    found = docs.where("doc_id % 3 = 1").select("lang", language_id.identify(docs["text"], model, docs).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang_pred for r in found]) > 0.97
    odd = odd_docs.select("doc_id", language_id.identify(odd_docs["text"], model, docs).alias("p")).collect()
    assert {r.p.lang_pred for r in odd if r.doc_id in (0, 1, 2, 3)} == {"und"}
    assert all(0 <= r.p.score <= 1 for r in odd)
    assert language_id.train(no_docs).predict("text") == ("und", 0.0, True)
    assert [model.predict(t)[0] for t in ("²", "½ ½", "12_3")] == ["und"] * 3


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 8, 9, 40])
def test_codewords_differ(n):
    assert len({tuple(row) for row in language_id.codewords(n)}) == n


def plain_perplexities(trusted, texts, order=4):
    """Interpolated modified Kneser-Ney over UTF-16 units, by dictionaries."""
    def units(text):
        raw = text.encode("utf-16-le")
        return (10,) * (order - 1) + tuple(max(1, raw[i] | raw[i + 1] << 8) for i in range(0, len(raw), 2))

    def runs(text, k):
        u = units(text)
        return [u[i - k + 1:i + 1] for i in range(order - 1, len(u))]

    levels = {order: Counter(g for t in trusted for g in runs(t, order))}
    for k in range(order - 1, 0, -1):
        levels[k] = Counter(g[1:] for g in levels[k + 1])
    cuts, follow = {}, defaultdict(list)
    for k, level in levels.items():
        n = [sum(v == i for v in level.values()) for i in range(5)]
        rate = n[1] / (n[1] + 2 * n[2]) if n[1] else 0
        cuts[k] = [min(0.9 * i, max(0.1, i - (i + 1) * rate * n[i + 1] / n[i])) if n[1] and n[i] else 0.5 for i in (1, 2, 3)]
        for g, c in level.items():
            follow[g[:-1]].append((c, cuts[k][min(c, 3) - 1]))

    def p(g):
        if not g:
            return 2.0 ** -16
        after = follow[g[:-1]]
        if not after:
            return p(g[1:])
        c = levels[len(g)][g]
        own = c - cuts[len(g)][min(c, 3) - 1] if c else 0
        return (own + sum(cut for _, cut in after) * p(g[1:])) / sum(n for n, _ in after)

    return [float(np.exp(-np.mean([np.log(p(g)) for g in runs(t, order)]))) if t else 1.0 for t in texts]


def test_perplexities_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(quality_model, "CHUNK_BYTES", 2000)
    rng = random.Random(7)
    texts = [prose(i, rng.randint(1, 60)) + rng.choice(["", " \U0001f600", "\néа\0"]) for i in range(120)] + ["", "x"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = {r.id: r for r in quality_model.score(docs, docs.where("doc_id < 70").select("doc_id"), "doc_id", "text", "lang").collect()}
    held = {i for i, r in rows.items() if r.held}
    assert held and held < set(range(70))
    want = plain_perplexities([t for i, t in enumerate(texts[:70]) if i not in held], texts)
    assert np.allclose([rows[i].perplexity for i in range(len(texts))], want, rtol=1e-5)
    assert all(r.perplexity <= r.hard_chars * (1 + 1e-9) for r in rows.values())


def test_quality_model_rejects_noise(spark, odd_docs, no_docs):
    rng = random.Random(1)
    noise = ["".join(rng.choice("QZ#%7x") for _ in range(300)) for _ in range(20)]
    rows = [(i, prose(i, 80), "en") for i in range(80)] + [(100 + i, t, "en" if i % 2 else None) for i, t in enumerate(noise)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = docs.where("doc_id < 60").select("doc_id")
    assert {r.doc_id for r in quality_model.keep_good(docs, trusted).collect()} == set(range(80))
    assert quality_model.judge(odd_docs, odd_docs.select("doc_id")).count() == odd_docs.count()
    assert quality_model.keep_good(docs, trusted.limit(0)).count() == len(rows)
    assert quality_model.judge(no_docs, trusted).count() == 0


def test_quality_model_rejects_foreign_gibberish_and_shuffled_words(spark):
    """All texts are made up: phrases in Cyrillic letters, the same words shuffled, and random letters."""
    rng = random.Random(3)
    letters = "абвгдежзиклмнопрстуфхцчшыэюя"
    word = lambda: "".join(rng.choice(letters) for _ in range(rng.randint(3, 8)))
    phrases = [" ".join(word() for _ in range(6)) for _ in range(40)]
    good = [" ".join(rng.choice(phrases) for _ in range(20)) for _ in range(80)]
    shuffled = [" ".join(rng.sample(text.split(), 120)) for text in good[:10]]
    random_letters = [" ".join(word() for _ in range(120)) for _ in range(10)]
    docs = spark.createDataFrame([(i, text, "ru") for i, text in enumerate(good + shuffled + random_letters)],
                                 "doc_id long, text string, lang string")
    kept = quality_model.keep_good(docs, docs.where("doc_id < 60").select("doc_id"))
    assert {r.doc_id for r in kept.collect()} == set(range(80))


def test_fill_comes_closest():
    rng = random.Random(2)
    for _ in range(300):
        counts, room = {rng.randint(1, 40): rng.randint(1, 4) for _ in range(rng.randint(0, 6))}, rng.randint(0, 90)
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        chosen = packing.fill(counts, room)
        assert all(0 < n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)


def test_packed_ids_equal_the_tokenizer(spark, odd_docs, no_docs):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    path = f"{folder}/byte_bpe_50k.tiktoken"
    end = "<|endoftext|>"
    literal = spark.createDataFrame([(900, f"one {end} two{end}{end}\n{end[:-1]} x"), (901, end)], "doc_id long, text string")
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text").union(literal)
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path, capacity=512).collect():
        assert 0 < r.length <= 512
        assert len(r.ids) == 4 * r.length
        parts[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4"), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        found = sorted(parts.pop(r.doc_id), key=lambda p: p[0])
        ids = np.concatenate([p[1] for p in found])
        assert ids.tolist() == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        assert [p[0] for p in found] == np.cumsum([0, *(len(p[1]) for p in found)])[:-1].tolist()
        assert {p[2] for p in found} == {len(ids)}
    assert not parts
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 512
    assert packing.pack_documents(odd_docs, path).where("start = 0").count() == odd_docs.count()
    assert packing.pack_documents(no_docs, path).count() == 0


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 4000)
    html = {i: f"<p>{prose(i % 7, 60)}</p>" for i in range(40)} | {50: None, 51: "", 52: "small", 53: "small", 54: "é" * 50, 55: "é" * 50}
    rows = [(i, None if i % 5 == 0 else f"http://x.example/{i}\r\nInjected: 1", text) for i, text in html.items()]
    pages = spark.createDataFrame([*rows, rows[3], (None, "u", "lost " * 40)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/a")
    found = warc.read_archives(spark, f"{tmp_path}/a").collect()
    assert Counter(r.record_id for r in found) == Counter(str(r.page_id) for r in pages.collect())
    for r in found:
        if r.record_id == "None":
            continue
        payload = (html[int(r.record_id)] or "").encode()
        first = min(i for i, h in html.items() if (h or "").encode() == payload)
        again = len(payload) >= 100 and first != int(r.record_id)
        assert r.payload_digest == hashlib.sha256(payload).hexdigest()
        assert r.payload_bytes == len(payload)
        assert (r.record_type, r.refers_to) == (("revisit", str(first)) if again else ("response", None))
        assert r.payload == (b"" if again else payload)
    warc.write_archives(pages.limit(0), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_zip64_directories(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("a", b"x" * 500)
        archive.writestr("b", b"second")
    raw = out.getvalue()
    members = warc.zip_members(lambda at, n: raw[at:at + n], len(raw))
    assert {name: raw[at:at + n] for name, (at, n) in members.items()} == {"a": b"x" * 500, "b": b"second"}
    with pytest.raises(ValueError, match="not a ZIP file"):
        warc.zip_members(lambda at, n: b"none"[at:at + n], 4)
