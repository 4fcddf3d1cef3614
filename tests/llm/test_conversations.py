"""Exact copies, the prefix trie and the repair of turns against brute force. All turns and texts are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerhawk.llm import exact_copies, prefix_trie, turn_repair
from ledgerhawk.llm.text import joined_digests
from tests.llm.conftest import prose

TURNS = "conv_id long, turn long, role string, text string, conv string"


def bare(text):
    return "".join(c for c in text or "" if c not in " \t\n\x0b\f\r")


@pytest.mark.parametrize("room", [exact_copies.BUCKET_BYTES, 2000])
def test_exact_copies(spark, monkeypatch, odd_texts, room):
    monkeypatch.setattr(exact_copies, "BUCKET_BYTES", room)
    texts = {i: prose(i % 150, 12) + " " * (i % 7) for i in range(600)}
    texts |= {1000 + i: "  one common\ttext" + "\n" * (i % 3) for i in range(300)}
    texts |= {2000 + i: t for i, t in enumerate(odd_texts)}
    docs = spark.createDataFrame([(t, i, "x") for i, t in texts.items()], "text string, doc_id long, digest string")
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[bare(t)].append((-len(t or ""), i))
    rows = {r.doc_id: r for r in exact_copies.find_copies(docs).collect()}
    assert rows.keys() == texts.keys()
    for i, t in texts.items():
        group = groups[bare(t)]
        keep = min(group)[1]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (keep, len(group), i == keep)
        assert rows[i].digest == hashlib.sha256(bare(t).encode()).digest()


def test_exact_copies_of_odd_rows(spark, no_docs):
    assert exact_copies.find_copies(no_docs).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (None, "ab "), (3, "ab"), (3, "ab"), (4, "c")], "doc_id long, text string")
    rows = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in exact_copies.find_copies(docs).collect())
    assert rows == [("3", "None", 4, False), ("3", "None", 4, False), ("4", "4", 1, True),
                    ("None", "None", 4, True), ("None", "None", 4, True)]


def test_directory_splits_only_overfull_buckets():
    buckets = exact_copies.directory(np.array([9.0, 1, 1, 1, 1, 1, 1, 1]), 5)
    assert buckets.tolist() == [0, 1, 2, 2, 3, 3, 3, 3]
    assert exact_copies.directory(np.array([1.0, 1, 1, 1]), 5).tolist() == [0]


def plain_trie(convs):
    """Nodes as {(smallest conversation, depth): values} from all prefixes."""
    through, ends = defaultdict(set), {}
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            through[tuple(turns[:d])].add(conv)
        ends[conv] = tuple(turns)
    children = defaultdict(list)
    for prefix in through:
        if prefix:
            children[prefix[:-1]].append(prefix)

    def totals(prefix):
        below = [totals(c) for c in children[prefix]]
        own = (len(through[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    nodes = {(min(members), len(p)): (min(through[p[:-1]]) if p else None, len(members), len(children[p]), *totals(p))
             for p, members in through.items()}
    return nodes, {conv: (min(through[p]), len(p)) for conv, p in ends.items()}


def test_prefix_trie(spark):
    rng = random.Random(5)
    convs = {i: [(rng.choice("ua"), rng.choice(["", "x", "yy"])) for _ in range(rng.randrange(7))] for i in range(300)}
    convs |= {300 + i: convs[7][:2] + [("u", "same")] * (i % 40) for i in range(90)}
    rows = [(c, t if t else None, role, text or None, "clash") for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in convs] + [(None,)], "conv_id long")
    trie = prefix_trie.build_trie(spark.createDataFrame([*rows, (None, 1, "u", "x", "")], TURNS), ids)
    nodes, ends = plain_trie(convs)
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars)
           for r in trie.nodes.collect()}
    assert got == nodes
    assert {r.member: (r.conv_id, r.depth) for r in trie.ends.collect()} == ends


def test_no_conversations_have_no_trie(spark):
    trie = prefix_trie.build_trie(spark.createDataFrame([], TURNS))
    assert trie.nodes.count() == trie.ends.count() == 0


def plain_repair(turns):
    """Least (cost, edits) by dynamic programming over all edits."""
    step = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    best = {0: (0, "")}

    def relaxed(best):
        for _ in range(3):
            for state, (cost, audit) in list(best.items()):
                for role in "ua":
                    if (state, role) in step:
                        to = step[state, role]
                        best[to] = min(best.get(to, (10**9, "")), (cost + 3, audit + "I"))
        return best

    for initial, fault in turns:
        after = {}
        for state, (cost, audit) in relaxed(best).items():
            ways = [(4, "D", state)]
            if fault in ("", "truncated"):
                extra = 3 * bool(fault)
                ways += [(extra, "K", step[state, initial])] if (state, initial) in step else []
                ways += [(3 + extra, "R", step[state, role]) for role in "ua" if (state, role) in step]
            for more, edit, to in ways:
                after[to] = min(after.get(to, (10**9, "")), (cost + more, audit + edit))
        best = after
    return min(way for state, way in relaxed(best).items() if state in (0, 3))


@pytest.mark.parametrize("section", [1, 3, 32])
def test_cheapest_edits(monkeypatch, section):
    monkeypatch.setattr(turn_repair, "SECTION", section)
    rng = random.Random(section)
    for _ in range(1500):
        turns = [(rng.choice("suuuaaax"), rng.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(rng.randrange(9))]
        assert turn_repair.cheapest_edits(turns) == plain_repair(turns), turns


def test_repaired_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 4, "user", "And"), (1, 4, "user", "And"), (1, 5, "assistant", " "),
            (2, None, "assistant", "Hello!"), (2, None, None, None), (None, 1, "user", "Who?"), (4, 9, "system", "Be kind.")]
    rows += [(5, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(200)]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], TURNS)
    plans = turn_repair.diagnose(turns)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert got[1] == (2, 1, 1, 1, 1, 12, "KKDDD")
    assert got[2] == (0, 1, 0, 0, 1, 7, "DIK")
    assert got[None][-2:] == (3, "KI") and got[4][-2:] == (4, "D")
    fixed = turn_repair.repair(turns, plans)
    texts = defaultdict(list)
    for r in fixed.where("edit != 'D'").collect():
        texts[r.conv_id].append((r.role, r.text))
    assert texts[2] == [("user", ""), ("assistant", "Hello!")] and 4 not in texts
    assert texts[None] == [("user", "Who?"), ("assistant", "")]
    assert all([r for r, _ in t] == ["user", "assistant"] * (len(t) // 2) for t in texts.values())
    assert {r.conv_id for r in fixed.collect()} == {1, 2, None, 4, 5}
    assert turn_repair.diagnose(spark.createDataFrame([], TURNS)).count() == 0


def test_joined_digests(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").cast("string").alias("v"), "id")
    ordered = rows.repartition(2, "k").sortWithinPartitions("k", "id").drop("id")
    want = {k: hashlib.sha256(",".join(str(i) for i in range(k, 1000, 3)).encode()).hexdigest() for k in range(3)}
    assert {r.k: r.digest for r in joined_digests(ordered, "v", ",").collect()} == want
