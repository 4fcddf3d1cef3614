"""Quality of documents by their perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney n-gram model over all UTF-16
units, so it sees every script and grows with the trusted texts. Documents and
trusted ids are dealt by id into chunks of bounded size. A chunk counts its
distinct n-grams once. The counts are joined with the model's, sharded by
n-gram, and what the model knows about them returns to the chunk, where
all its documents are priced. No shard grows with one common n-gram, since a
chunk asks for it once, and texts are shuffled once.

A mean over a whole text hides a few foreign words. So a document is judged by
the perplexity of the whole text, of its hardest characters and of its hardest
short runs. Limits are high quantiles by language over trusted documents that
the model never saw.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhawk.session import cut_lineage

ORDER = 4
UNIT_BITS = 16
CHUNK_BYTES = 16 << 20
BLOCK_CHARS = 1 << 20
HELD_OUT = 5
QUANTILE = 0.997
LEAST_HELD = 20
SPARE = 30
HARD_CHARS = 0.02
HARD_RUNS = 0.005
SCORES = ["perplexity", "hard_chars", "hard_runs"]
MASKS = [(1 << UNIT_BITS * k) - 1 for k in range(ORDER)]


def grams(text: str) -> np.ndarray:
    """ORDER units up to each unit of the text, packed into one number; the text starts after empty lines."""
    units = np.frombuffer(("\n" * (ORDER - 1) + text).encode("utf-16-le"), "<u2").astype(np.uint64)
    units = np.maximum(units, 1)  # a missing unit is 0
    n = len(units) - ORDER + 1
    out = np.zeros(n, np.uint64)
    for i in range(ORDER):
        out = out << np.uint64(UNIT_BITS) | units[i:i + n]
    return out


def _texts(chunk: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The chunk's documents, which of them the model counts, and which trusted ones are held out of it."""
    marks = set(chunk.filter(chunk["trusted"])["id"].to_pylist())
    docs = chunk.filter(pc.invert(chunk["trusted"]))
    trusted = np.array([i in marks for i in docs["id"].to_pylist()], bool)
    held = trusted & (docs["hash"].to_numpy() % HELD_OUT == 0)
    return docs, trusted & ~held, held


def _blocks(texts: list[str]) -> Iterator[list[np.ndarray]]:
    """The n-grams of each text, a bounded number of characters at a time."""
    block, size = [], 0
    for text in texts:
        block.append(grams(text))
        size += len(block[-1])
        if size > BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _distinct(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of some texts, and how often they occur."""
    parts = [pa.array(np.concatenate(block)).value_counts() for block in _blocks(texts)]
    seen, at = np.unique(np.concatenate([np.empty(0, np.uint64), *[p.field(0).to_numpy() for p in parts]]), return_inverse=True)
    return seen, np.bincount(at, np.concatenate([np.empty(0), *[p.field(1).to_numpy() for p in parts]]), len(seen)).astype(np.int64)


def _count(chunk: pa.Table) -> pa.Table:
    """Distinct n-grams of all orders in a chunk. ``n`` counts the longest ones in trusted texts."""
    docs, counted, _ = _texts(chunk)
    texts = [t or "" for t in docs["text"].to_pylist()]
    seen, n = _distinct([t for t, own in zip(texts, counted) if own])
    rest = np.setdiff1d(_distinct([t for t, own in zip(texts, counted) if not own])[0], seen, assume_unique=True)
    longest = np.concatenate([seen, rest])
    shorter = np.concatenate([longest >> np.uint64(UNIT_BITS), *[longest & np.uint64(m) for m in MASKS]])
    shorter = np.unique(np.concatenate([shorter, *[shorter & np.uint64(m) for m in MASKS[1:-1]]]))
    found = np.concatenate([longest, shorter]).view(np.int64)
    return pa.table({"chunk": np.full(len(found), chunk["chunk"][0].as_py()), "gram": found,
                     "n": np.concatenate([n, np.zeros(len(found) - len(n), np.int64)])})


def _order(gram: Column) -> Column:
    return sum((F.shiftrightunsigned(gram, UNIT_BITS * k) != 0).cast("int") for k in range(ORDER))


def _suffix(gram: Column, units: int) -> Column:
    return gram.bitwiseAND(MASKS[units])


def language_model(counts: DataFrame) -> DataFrame:
    """What the model knows of each n-gram, given ``gram`` and ``n`` of the longest ones.

    ``own`` is its discounted count. ``total`` and ``left`` sum the counts and
    the discounts of the n-grams that lengthen it by a unit. Orders below the
    highest count distinct left neighbours. Discounts for counts of 1, 2 and
    more follow from how many n-grams of the order occur 1 to 4 times.
    """
    gram = F.col("gram")
    kinds = counts.where("n > 0").select(F.explode(F.array(gram, *[_suffix(gram, k) for k in range(2, ORDER)])).alias("gram")).distinct()
    shorter = F.coalesce(*[F.when(F.shiftrightunsigned(gram, UNIT_BITS * k) != 0, _suffix(gram, k)) for k in range(ORDER - 1, 0, -1)])
    levels = counts.union(kinds.groupBy(shorter.alias("gram")).agg(F.count("*").alias("n"))).withColumn("order", _order(gram))
    ones, twos, threes, fours = (F.count_if(F.col("n") == i) for i in range(1, 5))
    rate = ones / (ones + 2 * twos)

    def cut(i: int, here: Column, more: Column) -> Column:
        # Kept inside these bounds, so that every context leaves something to lower orders.
        return F.when((ones > 0) & (here > 0), F.least(F.lit(0.9 * i), F.greatest(F.lit(0.1), i - (i + 1) * rate * more / here))) \
            .otherwise(0.5)

    cuts = levels.groupBy("order").agg(cut(1, ones, twos).alias("cut1"), cut(2, twos, threes).alias("cut2"),
                                       cut(3, threes, fours).alias("cut3"))
    own = levels.join(F.broadcast(cuts), "order").select(
        "gram", "n", F.when(F.col("n") == 1, F.col("cut1")).when(F.col("n") == 2, F.col("cut2")).otherwise(F.col("cut3")).alias("cut"))
    none = F.lit(None).cast("double")
    contexts = own.groupBy(F.shiftrightunsigned("gram", UNIT_BITS).alias("gram")).agg(
        none.alias("own"), F.sum("n").cast("double").alias("total"), F.sum("cut").alias("left"))
    return own.select("gram", (F.col("n") - F.col("cut")).alias("own"), none.alias("total"), none.alias("left")).union(
        contexts).groupBy("gram").agg(*[F.max(c).alias(c) for c in ("own", "total", "left")])


class Prices:
    """Negative log probabilities, from what the model knows of a chunk's n-grams."""

    def __init__(self, known: pa.Table) -> None:
        keys = known["gram"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        # The last place stands for all that the model doesn't know.
        self.keys = np.append(keys[order], np.uint64(0))
        self.own, self.total, self.left = (
            np.append(np.nan_to_num(known[c].to_numpy()[order].astype(np.float64)), 0) for c in ("own", "total", "left"))

    def _at(self, found: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.keys[:-1], found)
        return np.where(self.keys[place] == found, place, len(self.keys) - 1)

    def costs(self, found: np.ndarray) -> np.ndarray:
        """The cost of the last unit of each n-gram."""
        p = np.full(len(found), 2.0 ** -UNIT_BITS)
        for k in range(1, ORDER + 1):
            gram = found & np.uint64(MASKS[k]) if k < ORDER else found
            context, here = self._at(gram >> np.uint64(UNIT_BITS)), self._at(gram)
            seen = self.total[context] > 0
            p = np.where(seen, (self.own[here] + self.left[context] * p) / np.where(seen, self.total[context], 1), p)
        return -np.log(p)


def summary(cost: np.ndarray) -> tuple[float, ...]:
    """Perplexity of a text, of its hardest characters, and of its hardest runs of ORDER characters."""
    def hardest(values: np.ndarray, share: float) -> float:
        n = 1 + int(len(values) * share)
        return float(np.exp(np.partition(values, len(values) - n)[-n:].mean()))

    sums = np.cumsum(np.append(0.0, cost))
    width = min(ORDER, len(cost))
    return float(np.exp(cost.mean())), hardest(cost, HARD_CHARS), hardest((sums[width:] - sums[:-width]) / width, HARD_RUNS)


def _price(chunk: pa.Table, known: pa.Table) -> pa.Table:
    """Scores of a chunk's documents; null and empty texts have perplexity 1."""
    docs, _, held = _texts(chunk)
    prices, scores = Prices(known), []
    for block in _blocks([t or "" for t in docs["text"].to_pylist()]):
        packed = pa.array(np.concatenate(block)).dictionary_encode()
        cost = prices.costs(packed.dictionary.to_numpy())[packed.indices.to_numpy()]
        scores += [summary(part) if len(part) else (1.0,) * len(SCORES) for part in np.split(cost, np.cumsum([len(b) for b in block])[:-1])]
    table = docs.select(["id", "lang", "hash"]).append_column("held", pa.array(held))
    for name, column in zip(SCORES, zip(*scores) if scores else [()] * len(SCORES)):
        table = table.append_column(name, pa.array(column, pa.float64()))
    return table


def score(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """``id``, ``lang``, ``hash`` (of the text), ``held`` and the SCORES of each row."""
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 64)).first()[0] or 0
    chunks = max(1, math.ceil(size / CHUNK_BYTES))
    # With fewer partitions than other shuffles have, Spark would deal the texts a second time.
    partitions = max(chunks, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("hash"), F.lit(False).alias("trusted"))
    marks = trusted.select(F.col(id_col).alias("id"), F.lit(None).cast(docs.schema[lang_col].dataType).alias("lang"),
                           F.lit(None).cast("string").alias("text"), F.lit(0).cast("long").alias("hash"),
                           F.lit(True).alias("trusted")).where("id is not null")
    place = F.pmod(F.when(F.col("id").isNull(), F.col("hash")).otherwise(F.xxhash64("id")), F.lit(chunks))
    dealt = rows.union(marks).withColumn("chunk", place).repartition(partitions, "chunk")
    # Columns that can't be null spare filters that would differ between the places where the counts are used. So Spark
    # sees that these are the same and gathers them once.
    found = dealt.groupBy("chunk").applyInArrow(_count, "chunk long, gram long, n long").select(
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("chunk", "gram", "n")])
    model = language_model(found.where("n > 0").groupBy("gram").agg(F.coalesce(F.sum("n"), F.lit(0).cast("long")).alias("n")))
    known = found.select("gram", "chunk").join(model, "gram").select("chunk", "gram", *[
        F.col(c).cast("float").alias(c) for c in ("own", "total", "left")])
    kept = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("id", "lang", "hash"))
    return dealt.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
        _price, f"{kept}, held boolean, " + ", ".join(f"{c} double" for c in SCORES))


def _limit(name: str) -> Column:
    """A high quantile of a score. Few documents can't show one, so up to three deviations are added, fewer the more they are."""
    score = F.log(name)
    spare = 3 * F.coalesce(F.stddev(score), F.lit(0.0)) * F.least(F.lit(1.0), SPARE / F.count(score))
    return F.exp(F.percentile_approx(score, F.lit(QUANTILE), F.lit(10_000)) + spare).alias(f"{name}_limit")


def judge(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> DataFrame:
    """Scores, limits and verdict of each row.

    Columns: ``id``, ``lang``, ``hash`` (of the text), each of the SCORES and its
    ``_limit``, and ``kept``. ``trusted`` holds ids of trusted documents in
    ``id_col``; a fifth of them, by their texts' hash, set the limits and are
    held out of the model. A row is kept if no score exceeds the limit of its
    language. A null language, or one with fewer than LEAST_HELD such
    documents, takes the limits of all. Null and empty texts are kept. Without
    trusted documents nothing is rejected. Repeated rows are judged alike. An
    empty table gives no rows.
    """
    scored = cut_lineage(score(docs, trusted, id_col, text_col, lang_col))
    held, limits = scored.where("held"), [_limit(c) for c in SCORES]
    common = held.agg(*limits).first()
    # Grouping by a struct makes the join below deal out both sides itself and split a language that most rows have.
    by_lang = (held.where("lang is not null").groupBy(F.struct("lang").alias("own")).agg(*limits, F.count("*").alias("n"))
               .where(F.col("n") >= LEAST_HELD).select("own.lang", *[f"{c}_limit" for c in SCORES]))
    own = {f"{c}_limit": F.coalesce(f"{c}_limit", F.lit(common[f"{c}_limit"]).cast("double"), F.lit(float("inf"))) for c in SCORES}
    within = [F.col(c) <= F.col(f"{c}_limit") for c in SCORES]
    return (scored.drop("held").join(by_lang, "lang", "left").withColumns(own)
            .withColumn("kept", within[0] & within[1] & within[2]).select("id", *[c for c in scored.columns if c not in ("id", "held")], *own, "kept"))


def keep_good(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns."""
    lost = judge(docs, trusted, id_col, text_col, lang_col).where("not kept").select("id", "hash").distinct()
    return docs.join(lost, docs[id_col].eqNullSafe(lost["id"]) & F.xxhash64(docs[text_col]).eqNullSafe(lost["hash"]), "left_anti")
