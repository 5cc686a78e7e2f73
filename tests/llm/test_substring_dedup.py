"""Passage removal against a comparison of every window."""

import random
import re

from wearwatch.llm.substring_dedup import WINDOW, remove_repeated_passages


def plain(rows):
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - WINDOW + 1):
            first.setdefault(tuple(texts[i][at : at + WINDOW]), i)
    out = {}
    for i, words in texts.items():
        gone = set()
        for at in range(len(words) - WINDOW + 1):
            if first[tuple(words[at : at + WINDOW])] < i:
                gone |= set(range(at, at + WINDOW))
        out[i] = (len(words), len(gone), " ".join(x for k, x in enumerate(words) if k not in gone))
    return out


def test_removed_words_equal_plain_search(spark):
    rng = random.Random(5)
    passages = [[f"p{k}é{i}" for i in range(n)] for k, n in enumerate([12, 13, 14, 20, 90])]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randrange(6)):
            words += [f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(20))]
            words += rng.choice(passages)[rng.randrange(3) :]
        rows.append((i, "".join(x + rng.choice([" ", "\n", "\t ", "  "]) for x in words)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "a " * 40), (204, "a " * 30), (205, "b" * 100_000), (-3, rows[50][1])]
    result = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in result} == plain(rows)


def test_empty_table_missing_ids_and_other_columns(spark):
    schema = "doc_id long, text string, pos string, bucket int"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).collect() == []
    text = " ".join(map(str, range(15)))
    rows = [(None, text, "x", 1), (4, text, "x", 1), (4, text, None, 1), (9, text, "x", 1)]
    result = remove_repeated_passages(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in result) == [(0, 0), (4, 0), (4, 0), (9, 15)]
