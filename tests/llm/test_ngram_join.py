"""Near-duplicate components against a comparison of all pairs."""

import random
import re

from wearwatch.llm import ngram_join
from wearwatch.llm.components import connected_components
from wearwatch.llm.ngram_join import near_duplicate_components


def shingles(text):
    fold = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", fold)
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def all_pairs(rows):
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {i: (len(sets[i]), label[i]) for i in ids}


def test_components_equal_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Été", "ÉTÉ", "a b"]
    rows = []
    for family in range(12):
        base = rng.choices(words, k=rng.choice([1, 3, 5, 9, 40, 150, 400]))
        for copy in range(15):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 6])):
                text[rng.randrange(len(text))] = rng.choice(words)
            if copy % 5 == 4:
                text = text[: max(1, len(text) * 5 // 6)]
            rows.append((len(rows), rng.choice([" ", "\n", "  "]).join(text).upper() if copy % 3 else " ".join(text)))
    rows += [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "x" * 50_000), (1004, "x" * 50_000)]
    rng.shuffle(rows)
    result = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result.collect()} == all_pairs(rows)


def test_chain_of_near_copies_is_one_component(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(words[i : i + 100])) for i in range(0, 100, 4)]
    result = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in result.collect()} == {0}


def test_empty_table_missing_ids_and_other_columns(spark):
    schema = "doc_id long, text string, class string, tile int, label int"
    assert near_duplicate_components(spark.createDataFrame([], schema)).collect() == []
    text = "one two three four five six"
    rows = [(None, text, "x", 1, 1), (7, text, "x", 1, 1), (7, text, "x", 1, 1), (None, None, None, None, None)]
    result = near_duplicate_components(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in result if r.n_shingles) == [
        (0, 2, 7), (7, 2, 7), (7, 2, 7)]
    assert [r.component_id for r in result if not r.n_shingles] == [None]


def test_links_grow_with_the_members_of_a_group(spark, monkeypatch):
    counts = []

    def counted(links):
        counts.append(links.count())
        return connected_components(links)

    monkeypatch.setattr(ngram_join, "connected_components", counted)
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 20_000)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    for size in (300, 1200):
        rows = []
        for i in range(size):
            text = list(base)
            for at in rng.sample(range(120), 2):
                text[at] = f"other{rng.random()}"
            rows.append((i, " ".join(text)))
        result = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"))
        found = {r.doc_id: r.component_id for r in result.collect()}
        if size == 300:
            assert found == {i: label for i, (_, label) in all_pairs(rows).items()}
        assert counts[-1] < 4 * size
