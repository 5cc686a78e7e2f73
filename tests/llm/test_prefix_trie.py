"""The conversation prefix tree against one built from all prefixes in plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest

from wearwatch.llm.prefix_trie import prefix_trie, turn_lists

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def all_prefixes(rows):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in rows:
        path = tuple((role or "", text or "") for role, text in turns or [])
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
            if d:
                children[path[: d - 1]].add(path[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n, m in members.items()
    )


def result(frame):
    return sorted(tuple(-1 if x is None else x for x in row) for row in frame.collect())


@pytest.fixture
def small_shards(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    yield spark
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


# All turns below are made up for the tests.
def conversations(seed, n, texts, longest):
    rng = random.Random(seed)
    rows = []
    for conv in range(n):
        turns = [(rng.choice(["user", "assistant", None]), rng.choice(texts)) for _ in range(rng.randrange(longest))]
        if rows and rng.random() < 0.6:
            old = rng.choice(rows)[1] or []
            turns = old[: rng.randrange(len(old) + 1)] + turns[: rng.randrange(3)]
        rows.append((conv, turns))
    return rows


@pytest.mark.parametrize("seed", range(4))
def test_nodes_equal_all_prefixes_across_shards(small_shards, seed):
    rows = conversations(seed, 120, ["", "hi", "äöü", None, "x" * 300], 6)
    rows += [(500 + i, rows[7][1]) for i in range(40)] + [(900, None), (901, []), (902, [("user", "hi")] * 150), (3, rows[3][1])]
    random.Random(seed).shuffle(rows)
    frame = small_shards.createDataFrame([(*r, "other") for r in rows], SCHEMA)
    assert result(prefix_trie(frame)) == all_prefixes(rows)


def test_one_shard_and_rows_without_id(spark):
    rows = conversations(9, 60, ["a", "b"], 5)
    frame = spark.createDataFrame([(*r, "") for r in rows] + [(None, [("user", "a")], "")], SCHEMA)
    assert result(prefix_trie(frame)) == all_prefixes(rows)


def test_empty_table_has_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_are_ordered_with_nulls_first(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 0, "user", None), (None, 0, "user", "x"), (1, 2, "user", "c")]
    frame = turn_lists(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in frame.collect()] == [
        (1, [("", "a"), ("user", ""), ("user", "c"), ("user", "c")])
    ]
