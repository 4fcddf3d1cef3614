"""Find benchmark items inside documents, also where they were edited slightly.

For an item of ``n`` words, windows of ``n`` words slide over a document; a
shorter document is one window, as it may be an item that lacks some words. A
window's SimHash is looked up in an index of the item fingerprints, split into
eight blocks of one byte. Two fingerprints within ``RADIUS`` bits differ in at
most ``RADIUS // 8`` bits in at least one block, so the index finds every item
within the radius. Candidates are then verified exactly: the weighted Jaccard
similarity of word shingles, weighted by how often each occurs.

A window that shares no shingle with an item can't be similar to it, so windows
are only laid where a document holds one of an item's shingles. That loses no
match and leaves most documents after a single pass.

The items are a query set: they pass in blocks of bounded size over all
documents, which are neither shuffled nor cut.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 23
BLOCK_BYTES = 4 << 20
LEAKS_TYPE = "array<struct<item_id:{id_type},start_word:int,n_words:int,similarity:double>>"
PRIME = np.uint64(0x9E3779B185EBCA87)
ONES = np.bitwise_count(np.arange(256, dtype=np.uint8))


def word_hashes(text: str | None) -> np.ndarray:
    found = (text or "").encode().lower().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = (out ^ (out >> np.uint64(29))) * PRIME + words[i:i + n]
    return out ^ (out >> np.uint64(32))


def window_marks(shingles: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every run of ``size`` shingles, as eight bytes each."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    return np.packbits((sums[size:] - sums[:-size]) * 2 > size, axis=1)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags of shingles."""
    both, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(at[:len(a)], minlength=len(both)), np.bincount(at[len(a):], minlength=len(both))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class ItemIndex:
    """A bounded block of items, ready to be searched for in texts."""

    def __init__(self, items: list[tuple]) -> None:
        self.items = items

    @cached_property
    def groups(self) -> dict[tuple[int, int], dict]:
        """By words in a window and in a shingle: ids, bags of shingles and the block index."""
        by_size = defaultdict(list)
        for item_id, text in self.items:
            words = word_hashes(text)
            if len(words):
                size = min(SHINGLE, len(words))
                by_size[len(words), size].append((item_id, shingle_hashes(words, size)))
        groups = {}
        for (n, size), members in by_size.items():
            marks = np.concatenate([window_marks(s, len(s)) for _, s in members])
            apart = ONES[np.arange(256, dtype=np.uint8)[:, None, None] ^ marks]  # value, item, block
            groups[n, size] = {"members": members, "marks": marks, "near": apart <= RADIUS // 8}
        return groups

    @cached_property
    def known(self) -> dict[int, tuple]:
        """By words in a shingle: all items' shingles in order, the groups that hold each, and a quick first filter."""
        holders = defaultdict(lambda: defaultdict(set))
        for key, group in self.groups.items():
            for _, shingles in group["members"]:
                for value in shingles.tolist():
                    holders[key[1]][value].add(key)
        out = {}
        for size, by_value in holders.items():
            values = np.array(sorted(by_value), np.uint64)
            first = np.zeros(1 << 20, bool)
            first[values & np.uint64(len(first) - 1)] = True
            out[size] = values, [by_value[v] for v in values.tolist()], first
        return out

    def search(self, text: str | None) -> list[tuple]:
        """The best window of each item that the text holds: item id, first word, words, similarity."""
        words = word_hashes(text)
        best: dict = {}
        for size, (values, holders, first) in self.known.items():
            shingles = shingle_hashes(words, size)
            hits = np.flatnonzero(first[shingles & np.uint64(len(first) - 1)])
            at = np.minimum(np.searchsorted(values, shingles[hits]), len(values) - 1)
            real = values[at] == shingles[hits]
            places = defaultdict(list)
            for hit, value in zip(hits[real].tolist(), at[real].tolist()):
                for key in holders[value]:
                    places[key].append(hit)
            for key, hit in places.items():
                for start, item, score in self._windows(shingles, key, np.array(hit)):
                    if score > best.get(item, (0.0,))[0]:
                        best[item] = score, start, min(key[0], len(words))
        return [(item, start, n, score) for item, (score, start, n) in sorted(best.items(), key=lambda x: (x[1][1], str(x[0])))]

    def _windows(self, shingles: np.ndarray, key: tuple[int, int], hits: np.ndarray) -> Iterator[tuple]:
        group, n = self.groups[key], min(key[0] - key[1] + 1, len(shingles))
        # Runs of hits that windows of n shingles can bridge are handled together.
        for run in np.split(hits, np.flatnonzero(np.diff(hits) > n) + 1):
            lo, hi = max(0, run[0] - n + 1), min(len(shingles), run[-1] + n)
            for lo in range(lo, hi - n + 1, 1 << 14):
                part = shingles[lo:min(hi, lo + (1 << 14) + n - 1)]
                marks = window_marks(part, n)
                near = reduce(np.logical_or, (group["near"][marks[:, b], :, b] for b in range(8)))
                window, item = np.nonzero(near)
                apart = ONES[marks[window] ^ group["marks"][item]].sum(axis=1)
                for w, i in zip(window[apart <= RADIUS].tolist(), item[apart <= RADIUS].tolist()):
                    item_id, own = group["members"][i]
                    score = similarity(part[w:w + n], own)
                    if score >= SIMILARITY:
                        yield int(lo + w), item_id, score


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """Items in lists of at most BLOCK_BYTES of text, or one longer item."""
    block, held = [], 0
    for item_id, text in items.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        if block and held + len(text) > BLOCK_BYTES:
            yield block
            block, held = [], 0
        block.append((item_id, text))
        held += len(text)
    if block:
        yield block


def leaks(text: Column, items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Column:
    """A column with the benchmark items that each text holds, at the best place of each.

    Null and empty texts hold none, nor does any text if there are no items.
    Items without words are never found; an item shorter than a shingle is one
    shingle. Items that repeat under several ids are each found.
    """
    id_type = items.schema[id_col].dataType.simpleString()
    kind = LEAKS_TYPE.format(id_type=id_type)
    context = items.sparkSession.sparkContext
    found = []
    for block in item_blocks(items, id_col, text_col):
        shared = context.broadcast(ItemIndex(block))
        found.append(F.udf(lambda t, shared=shared: shared.value.search(t), kind, useArrow=True)(text))
    return F.concat(*found) if found else F.array().cast(kind)


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it; clean documents give none."""
    return docs.select(id_col, F.inline(leaks(F.col(text_col), items)))
