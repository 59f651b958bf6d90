"""The tree of shared beginnings against one built turn by turn, on made-up chats."""

import hashlib
import random
from collections import defaultdict

from railspark.llm import prefix_trie as module
from railspark.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, node int, first string"


def expected(rows):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in rows:
        path = tuple((role or "", text or "") for role, text in turns or ())
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv_id is None, conv_id or 0, len(path) == depth))
            if depth:
                children[path[:depth - 1]].add(path[:depth])

    def smallest(node):
        unnamed, conv_id, _ = min(members[node])
        return None if unnamed else conv_id

    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        parts = [below[child] for child in children[node]]
        below[node] = (sum(p[0] for p in parts) if parts else 1, own + sum(p[1] for p in parts))
        ends = ",".join(str(i) for unnamed, i, last in sorted(members[node]) if last and not unnamed)
        yield (smallest(node), len(node), smallest(node[:-1]) if node else None, len(members[node]),
               len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest())


def check(spark, rows):
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)
    assert sorted(map(tuple, prefix_trie(df).collect()), key=str) == sorted(expected(rows), key=str)


def test_shared_beginnings(spark, monkeypatch):
    monkeypatch.setattr(module, "ID_BITS", 2)
    draw = random.Random(8)
    rows = []
    for conv_id in range(-20, 150):
        turns = [(draw.choice(["user", "assistant"]), draw.choice(["yes", "né"])) for _ in range(draw.randint(0, 14))]
        if rows and draw.random() < 0.7:
            other = draw.choice(rows)[1] or []
            turns = other[:draw.randint(0, len(other))] + turns[:draw.randint(0, 3)]
        rows.append((conv_id, turns))
    copied = [("user", "hello")] * 9
    rows += [(1000 + i, copied) for i in range(40)]
    rows += [(500, None), (501, []), (3, [("user", None)]), (3, [(None, "")]), (3, [(None, None)]),
             (None, copied), (None, [("only", "here")]), (None, [("only", "here")]),
             (2000, [("a", "b" * 100_000)] * 3), (2001, [("x", str(i)) for i in range(3000)])]
    check(spark, rows)


def test_roles_and_texts_are_told_apart(spark):
    check(spark, [(1, [("ab", "c")]), (2, [("a", "bc")]), (3, [("", "1 1 ab")]), (4, [("1 1 a", "b")])])


def test_only_conversations_without_turns(spark):
    check(spark, [(4, []), (2, None)])


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
