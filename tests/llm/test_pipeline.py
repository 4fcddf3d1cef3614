"""The corpus pipeline over a small folder of made-up tables, stage by stage."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tests.llm.conftest import SCHEMA, prose

FOOTER = prose(902, 12)


def good(seed: int) -> str:
    return prose(seed, 70) + "\n" + prose(seed + 5000, 50)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good documents, junk, shared footers, near copies and a benchmark passage."""
    rng = random.Random(1)
    item = prose(900, 40)
    texts = {i: good(i) for i in range(100)}
    texts |= {i: "".join(rng.choice("QZ#%7x") for _ in range(300)) for i in range(100, 110)}  # made-up noise
    texts |= {i: prose(i, 90) + "\n" + FOOTER for i in range(110, 120)}
    texts |= {i: texts[i - 120] for i in range(120, 130)}
    texts |= {130: prose(130, 50) + " " + item + " " + prose(131, 50), 131: None, 132: ""}
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    # An id that repeats with other texts, one of them a copy of an earlier document.
    rows += [(7, good(700), "en", "s", 1), (None, good(701), "en", "s", 1), (99, texts[98], "en", "s", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(90)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    fluent = stages["quality classifier"](spark, docs, folder)
    assert {r.doc_id for r in fluent.collect()} == {r.doc_id for r in docs.collect()} - set(range(100, 110))
    lines = stages["line dedup"](spark, fluent, folder)
    assert [r.doc_id for r in lines.where(f"text like '%{FOOTER}'").collect()] == [119]
    assert lines.count() == fluent.count()
    single = stages["near duplicates"](spark, lines, folder)
    left = sorted((str(r.doc_id), r.text) for r in single.collect())
    assert not {str(i) for i in range(120, 130)} & {i for i, _ in left}
    assert {t for _, t in left} == {r.text for r in lines.collect()}
    assert [t for i, t in left if i == "7"] == sorted([good(7), good(700)])
    assert [t for i, t in left if i == "99"] == [good(99)]
    clean = stages["benchmark decontamination"](spark, single, folder)
    assert single.count() - clean.count() == 1 and clean.where("doc_id = 130").isEmpty()
    assert all(stage.columns == docs.columns for stage in (fluent, lines, single, clean))


def test_run_packs_what_is_left(spark, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    packed = corpus_pipeline.run(spark, folder)
    found = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert found == {None, 131, *range(100), *range(110, 120)}
