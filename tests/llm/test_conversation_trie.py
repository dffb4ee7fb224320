"""The conversation tree against one built turn by turn in memory.  All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

from catalog_search.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, name string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(rows, more=()):
    convs = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in convs.items()}
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[paths[conv][:depth]].append(conv)
            if depth:
                children[paths[conv][:depth - 1]].add(paths[conv][:depth])
        ends[paths[conv]].append(conv)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    return {(members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), *totals[n],
             hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members}


def built(spark, rows, more=None):
    turns = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)
    convs = None if more is None else spark.createDataFrame([(c,) for c in more], "conv_id bigint")
    got = conversation_trie(turns, convs).select(*COLUMNS).collect()
    assert len(got) == len(set(got))
    return set(map(tuple, got))


def test_random_conversations(spark):
    draw = random.Random(4)
    rows = [(c, t, "user" if t % 2 else "assistant", draw.choice(["hm", "ə", "yes please"]))
            for c in range(60) for t in range(draw.randrange(12))]
    assert built(spark, rows) == expected(rows)


def test_odd_rows(spark):
    long = [(7, t, "user", f"turn {t % 3}") for t in range(70)]
    rows = [(1, None, None, None), (1, 0, "user", ""), (2, None, "", ""), (2, 0, "user", None), (2, 0, "user", None),
            (3, 5, "a", "b"), (3, 5, "a", "a"), (4, 1, "ab", "c"), (5, 1, "a", "bc"), (None, 1, "a", "b"),
            (6, 1, "user", "long " * 20_000), *long, *[(8, *t[1:]) for t in long]]
    assert built(spark, rows, [3, 20, 0, None]) == expected(rows, [20, 0])


def test_no_conversations(spark):
    assert built(spark, []) == set()
    assert built(spark, [], [5]) == expected([], [5])
