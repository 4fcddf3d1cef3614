"""Exact copies of texts, found through an extendible-hash index on shared files.

Texts that differ only in white space are copies. Each text's 64-bit key leads
over a directory to a bucket. Overfull buckets split by the key's next bit, and
the directory doubles when a bucket needs more bits than it has. So a bucket
covers a range of keys, and one task owns it: the task chains the texts that
share a key, tells them apart byte by byte, and writes one entry for each
distinct text. Tasks merge the copies they see before they send a text, so a
text that fills a third of the corpus reaches its owner once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerhawk.session import cut_lineage, work_dir

BLANK = b" \t\n\x0b\f\r"
BUCKET_BYTES = 64 << 20
HELD_BYTES = 32 << 20
SPARE_BITS = 2


def squeeze(text: str | None) -> bytes:
    """The text in UTF-8 without ASCII white space."""
    return (text or "").encode().translate(None, BLANK)


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        bare = [squeeze(t) for t in texts]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([xxhash.xxh64_intdigest(b) >> 1 for b in bare], pa.int64()),
            pa.array([hashlib.sha256(b).digest() for b in bare]), pa.array([len(t or "") for t in texts], pa.int64()),
            pa.array([len(b) for b in bare], pa.int64())], ["id", "key", "digest", "chars", "size"])


def directory(sizes: np.ndarray, room: int) -> np.ndarray:
    """The bucket of each range of keys, given the bytes in each of a power of two of equal ranges.

    Starts with one bucket. While buckets hold more than ``room``, the
    directory doubles and each of them splits in two.
    """
    bits = len(sizes).bit_length() - 1
    bucket = np.zeros(len(sizes), np.int64)
    for depth in range(1, bits + 1):
        full = np.bincount(bucket, sizes)[bucket] > room
        if not full.any():
            return bucket[::len(sizes) >> depth - 1]
        upper = np.arange(len(sizes)) >> bits - depth & 1
        bucket = np.unique(bucket * 2 + (full & upper), return_inverse=True)[1]
    return bucket


class _Deal:
    """Sends each distinct text of a task to its bucket, with its copies' count and the best of them."""

    def __init__(self, buckets: np.ndarray, id_type: pa.DataType) -> None:
        self.buckets, self.id_type = buckets, id_type
        self.shift = 63 - (len(buckets).bit_length() - 1)

    def _batch(self, held: dict[bytes, tuple]) -> pa.RecordBatch:
        keys = np.array([xxhash.xxh64_intdigest(t) >> 1 for t in held], np.int64)
        chars, _, ids, counts = zip(*held.values())
        return pa.RecordBatch.from_arrays([
            pa.array(self.buckets[keys >> self.shift].astype(np.int32)), pa.array(keys), pa.array(list(held), pa.binary()),
            pa.array([-c for c in chars], pa.int64()), pa.array(ids, self.id_type), pa.array(counts, pa.int64())],
            ["bucket", "key", "text", "keep_chars", "keep_id", "copies"])

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for mark, text in zip(*(c.to_pylist() for c in batch.columns)):
                bare, own = squeeze(text), (-len(text or ""), mark is None, mark, 1)
                size += len(bare) if bare not in held else 0
                held[bare] = best(held.get(bare), own)
                if size > HELD_BYTES:
                    yield self._batch(held)
                    held, size = {}, 0
        if held:
            yield self._batch(held)


def best(a: tuple | None, b: tuple) -> tuple:
    """Of two (-characters, no id, id, copies) the first in order, with the copies of both."""
    if a is None:
        return b
    return (*(a if a[:2] < b[:2] or a[:2] == b[:2] and (a[1] or a[2] <= b[2]) else b)[:3], a[3] + b[3])


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each distinct text. Rows come sorted by key; texts that share a key form a chain."""
    key, chain, schema = None, {}, None

    def entries() -> pa.RecordBatch:
        chars, _, ids, copies = zip(*chain.values())
        return pa.RecordBatch.from_arrays([
            pa.array([key[0]] * len(chain), pa.int32()), pa.array([key[1]] * len(chain), pa.int64()),
            pa.array([hashlib.sha256(t).digest() for t in chain]), pa.array(list(chain), pa.binary()),
            pa.array([-c for c in chars], pa.int64()), pa.array(ids, schema.field("keep_id").type),
            pa.array(copies, pa.int64())], ["bucket", "key", "digest", "text", "keep_chars", "keep_id", "copies"])

    for batch in batches:
        schema, done = batch.schema, []
        for bucket, k, text, chars, mark, copies in zip(*(c.to_pylist() for c in batch.columns)):
            if (bucket, k) != key:
                if chain:
                    done.append(entries())
                key, chain = (bucket, k), {}
            # A dict tells texts apart by their bytes, whatever their hash.
            chain[text] = best(chain.get(text), (-chars, mark is None, mark, copies))
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if chain:
        yield entries()


def build_index(docs: DataFrame, marks: DataFrame, folder: str, id_col: str, text_col: str) -> DataFrame:
    """Write one entry for each distinct text to ``folder``, by buckets, and read the entries."""
    spark = docs.sparkSession
    total = marks.agg(F.sum("size")).first()[0] or 0
    bits = max(0, int(total // BUCKET_BYTES)).bit_length() + SPARE_BITS
    sizes = np.zeros(1 << bits)
    for cell, size in marks.groupBy(F.shiftright("key", 63 - bits).alias("cell")).agg(F.sum("size")).collect():
        sizes[cell] = size
    buckets = directory(sizes, BUCKET_BYTES)
    id_type = docs.schema[id_col].dataType
    columns = f"text binary, keep_chars long, keep_id {id_type.simpleString()}, copies long"
    dealt = docs.select(id_col, text_col).mapInArrow(
        _Deal(buckets, to_arrow_type(id_type)), f"bucket int, key long, {columns}")
    (dealt.repartitionById(int(buckets.max()) + 1, F.col("bucket")).sortWithinPartitions("bucket", "key")
     .mapInArrow(_own, f"bucket int, key long, digest binary, {columns}").write.parquet(folder))
    return spark.read.parquet(folder)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Each row's id, ``keep_id``, ``group_size``, ``kept`` and ``digest`` (SHA-256 of the text without white space).

    Of equal texts, the row with the most characters stays, then the one with
    the smallest id; rows without an id come last. A null text counts as
    empty. Rows that repeat an id and a text are one document and share its
    fate. An empty table gives no rows. The index stays in ``folder``, by
    default a new one beside the cluster's checkpoints.
    """
    marks = cut_lineage(docs.select(id_col, text_col).mapInArrow(
        _mark, f"id {docs.schema[id_col].dataType.simpleString()}, key long, digest binary, chars long, size long"))
    index = build_index(docs, marks, folder or work_dir(docs.sparkSession, "exact-copies"), id_col, text_col)
    kept = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))
    return marks.join(index.select("digest", "keep_chars", "keep_id", "copies"), "digest").select(
        F.col("id").alias(id_col), "keep_id", F.col("copies").alias("group_size"), kept.alias("kept"), "digest")
