"""Near-duplicate groups by SimHash fingerprints.

Word shingles vote on the bits of a 64-bit fingerprint. Texts whose
fingerprints differ in few bits are linked, and linked texts form a group.

Links come from an exact tiled comparison. Fingerprints within ``radius`` bits
agree in at least one of ``radius + 1`` bit ranges, so each distinct
fingerprint is filed once per range under the range's value. Files are sorted
by population count and cut into tiles of bounded size. Tile pairs whose
population counts differ by more than the radius are skipped; the others are
dealt out evenly and compared with numpy exclusive-or and bit counts. One
very common value thus becomes many pairs of tiles, not one long task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhawk.session import cut_lineage

SEED = 42
TILE_ROWS = 4096
BIT_TABLE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority bits of the XXH64 hashes of all word shingles; 0 without words."""
    found = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not found:
        return 0
    size = min(shingle, len(found))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), SEED) for s in zip(*(found[i:] for i in range(size)))),
                         ">u8", len(found) - size + 1)
    votes = [np.bincount(column, minlength=256) @ BIT_TABLE for column in hashes.view(np.uint8).reshape(-1, 8).T]
    bits = np.concatenate(votes) * 2 > len(hashes)
    return int(np.packbits(bits).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """Id and ``fingerprint`` (a signed long) of each row."""
    mark = F.udf(lambda text: fingerprint(text, shingle), "long", useArrow=True)
    return docs.select(F.col(id_col), mark(F.col(text_col)).alias("fingerprint"))


def _bit_ranges(mark: Column, parts: int) -> Column:
    edges = [64 * i // parts for i in range(parts + 1)]
    return F.array(*[
        F.struct(F.lit(i).alias("part"), F.shiftrightunsigned(F.shiftleft(mark, 64 - hi), 64 - hi + lo).alias("value"))
        for i, (lo, hi) in enumerate(zip(edges, edges[1:]))])


def _tile_pairs(batches: Iterator[pa.RecordBatch], radius: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Cut files, which come sorted by key and population count, into tiles and pair those that may hold links."""
    def pairs(tiles: list[tuple]) -> pa.RecordBatch:
        newest = tiles[-1]
        near = [t for t in tiles if t is newest or t[1] == newest[0] and newest[2] - t[3] <= radius]
        return pa.record_batch({"left": [t[4] for t in near], "right": [newest[4]] * len(near)})

    def cut(part: np.ndarray, value: np.ndarray, ones: np.ndarray, marks: np.ndarray) -> tuple:
        first, last = (part[0], value[0]), (part[-1], value[-1])
        shared = (part == part[0]) & (value == value[0])
        tail = (part == part[-1]) & (value == value[-1])
        return first, last, ones[shared][0], ones[tail][-1], marks.tobytes()

    tiles: list[tuple] = []
    rest = [np.empty(0, np.int64)] * 4
    for batch in batches:
        rest = [np.concatenate([a, b.to_numpy()]) for a, b in zip(rest, batch.columns)]
        while len(rest[0]) >= rows:
            tile = cut(*(a[:rows] for a in rest))
            rest = [a[rows:] for a in rest]
            tiles = [t for t in tiles if t[1] == tile[0]] + [tile]
            yield pairs(tiles)
    if len(rest[0]):
        yield pairs([*tiles, cut(*rest)])


def _lowest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n nodes with links a-b, the lowest node of each one's group."""
    low = np.arange(n)
    while not np.array_equal(low[a], low[b]):
        x, y = low[a], low[b]
        np.minimum.at(low, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(low, low[low]):
            low = low[low]
    return low


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of each tile pair, thinned to one per fingerprint without parting a group."""
    for batch in batches:
        for left, right in zip(*(c.to_pylist() for c in batch.columns)):
            x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
            found = []
            for i in range(0, len(x), 64):
                a, b = np.nonzero(np.bitwise_count(x[i:i + 64, None] ^ y) <= radius)
                found.append(np.stack([a + i, b + len(x)]))
            a, b = np.concatenate(found, axis=1)
            marks = np.concatenate([x, y])
            low = _lowest(len(marks), a, b)
            linked = marks != marks[low]
            yield pa.record_batch({"high": marks[linked].view(np.int64), "low": marks[low][linked].view(np.int64)})


def links(marks: DataFrame, radius: int) -> DataFrame:
    """Pairs (high, low) that connect all distinct ``fingerprint`` values within ``radius`` bits of each other."""
    filed = (marks.select("fingerprint").distinct()
             .select("fingerprint", F.inline(_bit_ranges(F.col("fingerprint"), radius + 1)))
             .select(F.col("part").cast("long"), "value", F.bit_count("fingerprint").cast("long").alias("ones"), "fingerprint"))
    tiles = (filed.repartition("part", "value").sortWithinPartitions("part", "value", "ones", "fingerprint")
             .mapInArrow(lambda it: _tile_pairs(it, radius, TILE_ROWS), "left binary, right binary"))
    spread = tiles.repartition(marks.sparkSession.sparkContext.defaultParallelism * 4, F.xxhash64("left", "right"))
    return spread.mapInArrow(lambda it: _compare(it, radius), "high long, low long")


def components(pairs: DataFrame) -> DataFrame:
    """Reduce links (high, low) to one row per linked node: (high, low) with low the group's smallest node.

    Alternates two steps until each group is a star around its smallest node:
    neighbours above a node move to the node's smallest neighbour, then those
    below it do. Minima are aggregated before they are joined back, so a node
    with very many links doesn't gather them in one task.
    """
    star = cut_lineage(pairs.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
                       .where("high != low").distinct())
    while True:
        both = star.union(star.select("low", "high")).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("least"))
        large = (both.join(least, "node").where("next > node")
                 .select(F.col("next").alias("high"), F.least("node", "least").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        moved = large.join(least, "high")
        star = cut_lineage(moved.select("high", F.col("least").alias("low"))
                           .union(moved.where("low != least").select("low", "least")).distinct())
        split = star.groupBy("high").count().where("count > 1").select("high")
        chained = star.select(F.col("low").alias("high")).join(star.select("high"), "high", "left_semi")
        if split.union(chained).isEmpty():
            return star


def near_duplicate_groups(docs: DataFrame, shingle: int, radius: int, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Id, ``fingerprint`` and ``component_id`` of each row.

    ``component_id`` is the smallest id of the rows that can be reached over
    links, the row itself included; null if none of them has an id. Texts
    without words (null, empty, white space) have fingerprint 0 and are linked
    like any other. Repeated rows each give a row. An empty table gives none.
    """
    marks = cut_lineage(fingerprints(docs, id_col, text_col, shingle))
    group = components(links(marks, radius)).select(F.col("high").alias("fingerprint"), F.col("low").alias("root"))
    by_mark = (marks.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
               .join(group, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    by_root = by_mark.groupBy("root").agg(F.min("least").alias("component_id"))
    known = by_mark.join(by_root, "root").select("fingerprint", "component_id")
    return marks.join(known, "fingerprint").select(id_col, "fingerprint", "component_id")
