"""Each stage of the corpus pipeline on small tables, and all of them together."""

import random
from pathlib import Path

import pytest

import corpus_pipeline as p
from wearwatch.session import work_path

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "score string, ambiguous string, lang_pred string, secrets string, mix_0 string, whole string, document string")
WORDS = {"aa": ["mira", "tova", "lemi", "sona", "rilo", "vane"], "bb": ["krzt", "pschu", "wrok", "ztek", "drumf", "glox"]}


def prose(lang, seed, size=40):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "a", "e"]) for _ in range(size))


def documents(spark, rows):
    own = ["own"] * 7
    return spark.createDataFrame([(i, text, lang, "web", len(text or ""), *own) for i, text, lang in rows], SCHEMA)


@pytest.fixture
def tables(spark, tmp_path):
    item = " ".join(f"question{i}" for i in range(20))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), item


def kept(frame, docs):
    assert frame.columns[: len(docs.columns)] == docs.columns
    rows = {r.doc_id: r for r in frame.collect()}
    assert all(r.secrets == r.score == r.mix_0 == r.whole == "own" for r in rows.values())
    return rows


def test_languages_are_corrected_and_unknown_ones_dropped(spark, tables):
    rows = [(i, prose(lang, i), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    docs = documents(spark, [*rows, (100, prose("aa", 100), None), (101, None, "aa"), (102, "12 34", "aa"), (103, "", "bb")])
    found = kept(p.keep_known_languages(spark, docs, tables[0]), docs)
    assert set(found) == {*range(60), 100}
    assert found[100].lang == "aa"


def test_one_near_duplicate_stays(spark, tables):
    text = prose("aa", 1, 100)
    docs = documents(spark, [(3, text, "aa"), (5, text + " end", "aa"), (4, text, "aa"), (9, prose("aa", 2), "aa"), (10, None, "aa"), (11, None, "aa")])
    assert set(kept(p.keep_one_of_near_duplicates(spark, docs, tables[0]), docs)) == {3, 9, 10, 11}


def test_benchmark_leaks_go(spark, tables):
    docs = documents(spark, [(1, f"{prose('aa', 1)} {tables[1]} {prose('aa', 2)}", "aa"), (2, prose("aa", 3), "aa"), (3, None, "aa")])
    assert set(kept(p.drop_benchmark_leaks(spark, docs, tables[0]), docs)) == {2, 3}


def test_secrets_are_redacted_and_documents_stay(spark, tables):
    # The password is made up for the test.
    docs = documents(spark, [(1, "before password=Abcdefgh12345 after", "aa"), (2, "nothing here", "aa"), (3, None, "aa")])
    found = kept(p.redact_secrets(spark, docs, tables[0]), docs)
    assert {i: (r.text, r.n_chars) for i, r in found.items()} == {1: ("before [assign] after", 21), 2: ("nothing here", 12), 3: (None, None)}


def test_mix_keeps_columns_and_adds_the_epoch(spark, tables):
    docs = documents(spark, [(i, prose("aa", i), "aa") for i in range(20)])
    mixed = p.mix_to_weights(spark, docs, tables[0])
    assert {"epoch", *docs.columns} <= set(mixed.columns)
    assert set(kept(mixed.select(*docs.columns), docs)) <= set(range(20))


@pytest.mark.parametrize("empty", [True, False])
def test_all_stages(spark, tables, empty):
    rows = [(i, prose(lang, i), lang) for i, lang in enumerate(["aa", "bb"] * 20)] + [(50, None, None), (51, prose("aa", 0), "aa")]
    documents(spark, [] if empty else rows).write.parquet(f"{tables[0]}/documents.parquet")
    work = Path(work_path(spark, "llm", fresh=False))
    before = set(work.glob("*"))
    mixed = p.run(spark, tables[0])
    assert len(set(work.glob("*")) - before) == 1, "only the result stays"
    found = {r.doc_id for r in mixed.collect()}
    assert found == set() if empty else found and found <= set(range(40))
