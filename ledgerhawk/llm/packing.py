"""Pack tokenised documents into training sequences of a fixed capacity.

A document's ids are cut where they fill a whole window; what remains is
packed by minimum bin slack. For each window the longest remaining piece is
placed, then a subset-sum over a bit set of reachable lengths picks the
multiset of remaining lengths that comes closest to the capacity, and the
counts of each length are traced back.

Pieces are dealt by hash into shards of bounded size that are packed apart, so
nothing depends on one group holding all pieces of a common length. Each shard
leaves at most its last few windows partly empty.
"""

from __future__ import annotations

import base64
import json
import math
from collections import defaultdict
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SHARD_BYTES = 8 << 20
ROW_BYTES = 32
PIECES_TYPE = "array<struct<start:long,length:long,ids:binary,doc_tokens:long>>"


class Tokenizer:
    """A byte-level BPE vocabulary as ranks, shipped to tasks and built there once.

    Tokens added to the vocabulary, which texts may hold literally, are read
    from the JSON file of the same name.
    """

    def __init__(self, path: str, end_id: int) -> None:
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self.added = {token["content"]: token["id"]
                      for token in json.loads(Path(path).with_suffix(".json").read_text("utf-8"))["added_tokens"]}
        self.end_id = end_id

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "added": self.added, "end_id": self.end_id}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens=self.added)

    def pieces(self, text: str | None, capacity: int) -> list[tuple]:
        """(start, length, ids, tokens in the document) of each window's worth of ids; ids are little-endian, 32 bits."""
        ids = np.array([*self.encoding.encode(text or "", allowed_special="all"), self.end_id], "<u4")
        return [(i, len(part), part.tobytes(), len(ids))
                for i in range(0, len(ids), capacity) if len(part := ids[i:i + capacity])]


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length come closest to ``room`` without exceeding it."""
    reach, steps = 1, []
    within = (1 << room + 1) - 1
    for length in sorted(counts, reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left and not reach >> room:
            copies = min(copies, left)
            steps.append((reach, length, copies))
            reach |= reach << length * copies & within
            left -= copies
            copies *= 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, defaultdict(int)
    for before, length, copies in reversed(steps):
        if not before >> total & 1:
            chosen[length] += copies
            total -= length * copies
    return dict(chosen)


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Windows as lists of positions in ``lengths``; each position lies in exactly one."""
    waiting = defaultdict(list)
    for i in range(len(lengths) - 1, -1, -1):
        waiting[lengths[i]].append(i)
    windows = []
    while waiting:
        longest = max(waiting)
        window = [waiting[longest].pop()]
        if not waiting[longest]:
            del waiting[longest]
        for length, n in fill({k: len(v) for k, v in waiting.items()} if longest < capacity else {},
                              capacity - longest).items():
            window += [waiting[length].pop() for _ in range(n)]
            if not waiting[length]:
                del waiting[length]
        windows.append(window)
    return windows


def _place(table: pa.Table, capacity: int) -> pa.Table:
    shard = table["shard"][0].as_py()
    table = table.drop_columns("shard").sort_by([("mark", "ascending"), ("start", "ascending")]).drop_columns("mark")
    lengths = table["length"].to_pylist()
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for n, window in enumerate(pack(lengths, capacity)):
        at = 0
        for i in window:
            sequence[i], offset[i] = (shard << 32) + n, at
            at += lengths[i]
    return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents and their places in sequences.

    Columns: the id, ``start`` (the document's ids before the piece),
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``
    (with the end id), ``sequence_id`` and ``offset`` (gapless from 0). A null
    or empty text is the end id alone. Rows that repeat an id, or have none,
    are packed as documents of their own. An empty table gives no pieces.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(Tokenizer(tokenizer_path, end_id))
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + ROW_BYTES)).first()[0] or 0
    shards = max(1, math.ceil(size / SHARD_BYTES))
    cut = F.udf(lambda text: tokenizer.value.pieces(text, capacity), PIECES_TYPE, useArrow=True)
    # Rows without an id may be alike, so they are told apart by their place in the input.
    row = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    pieces = (docs.select(id_col, row.alias("row"), F.inline(cut(F.col(text_col))))
              .withColumn("mark", F.xxhash64(id_col, "row", "start", "ids")).drop("row").withColumn("shard", F.pmod("mark", F.lit(shards))))
    id_type = docs.schema[id_col].dataType.simpleString()
    return pieces.groupBy("shard").applyInArrow(
        lambda table: _place(table, capacity),
        f"`{id_col}` {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
