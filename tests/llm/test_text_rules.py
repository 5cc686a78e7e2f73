"""Quality, benchmark search, secrets, languages, toxicity and mixing on small tables."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from wearwatch.llm.decontamination import drop_contaminated, find_benchmark_items
from wearwatch.llm.language_id import fit_language_model, predict_language
from wearwatch.llm.quality_rules import judge_quality
from wearwatch.llm.secret_scan import KINDS, PATTERNS, find_secrets, redact
from wearwatch.llm.source_mixing import leaf_budgets, mix_sources
from wearwatch.llm.toxicity import fit_toxicity_model, score_toxicity

DOCS = "doc_id long, text string, score string, secrets int, lang string"
ODD = [None, "", " \n\t", "é", "12 34", "x" * 60_000]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, "en") for i, t in enumerate(texts)], DOCS)


def test_quality_measures_equal_plain_counts(spark):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(["ab ", "é# ", "c\n", "dd|\t", " \n", "<x> "]) for _ in range(n)) for n in (9, 30, 60, 300)]
    texts += [" ".join(f"w{i}" for i in range(60)), " ".join(f"w{i // 5}" for i in range(60))]
    result = {r.doc_id: r for r in judge_quality(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        again = {k + j for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
        assert tuple(result[i])[1:7] == (
            len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), failed)
    assert result[len(texts) - 2].kept and not result[len(texts) - 1].kept
    assert judge_quality(docs(spark, ["a"]).limit(0)).collect() == []


def test_items_are_found_inside_long_documents(spark):
    item = [f"q{i}" for i in range(40)]
    filler = [f"f{i}" for i in range(5000)]
    few = item[:20] + ["changed"] + item[21:]
    texts = ODD + [" ".join(filler[:3000] + item + filler[3000:]).upper(), " ".join(few), " ".join(item[:30]), "two words"]
    items = spark.createDataFrame([(7, " ".join(item), 1), (8, "two words", 1), (9, None, 1), (None, "f1", 1)], "item_id long, text string, doc_id int")
    table = docs(spark, texts)
    found = {(r.doc_id, r.item_id, r.n_shared) for r in find_benchmark_items(table, items).collect()}
    assert found == {(6, 7, 36), (7, 7, 31), (9, 8, 1)}
    assert {r.doc_id for r in drop_contaminated(table, items).collect()} == {0, 1, 2, 3, 4, 5, 8}
    assert find_benchmark_items(table, items.limit(0)).collect() == []


def test_items_of_few_words_are_found_inside_longer_texts(spark):
    texts = ["a b c Red blue d e f", "red", "x red", "red green blue one two", "blue red green", "a b c d e f one two three four"]
    items = spark.createDataFrame([(1, "red blue"), (2, "RED"), (3, "one two three four")], "item_id long, text string")
    table = docs(spark, texts)
    found = sorted((r.doc_id, r.item_id, r.n_shared, r.n_shingles) for r in find_benchmark_items(table, items).collect())
    assert found == [(0, 1, 1, 1), (0, 2, 1, 1), (1, 2, 1, 1), (2, 2, 1, 1), (3, 2, 1, 1), (4, 2, 1, 1), (5, 3, 1, 1)]
    assert drop_contaminated(table, items.where("item_id = 1")).count() == 5


def test_secret_spans_equal_plain_search(spark):
    # Made-up credentials and tokens.
    texts = ODD + ["😀 Password = 'abcdefghijkl' token: short secret=0123456789abcdef0123", "AKIA" + "Q7" * 8 + " AKIASHORT",
                   "password: token: abcdefghijklmnop", "key q9Zx3Lw8Vb2Nm5Kp7Jh4Gf1Ds6Aa0Qe end", "internationalization1internationalization"]
    plain = {"assign": r"(?:(?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
             "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)"}
    least = {"assign": 12, "access": 18, "hex": 16}
    found = find_secrets(docs(spark, texts))
    result = {r.doc_id: r.secrets for r in found.collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), KINDS.index(k), m.end()) for k, p in plain.items() for m in re.finditer(p, text or "") if len(m[1]) >= least[k])
        assert [(s.start, s.kind, s.end) for s in result[i] if s.kind < len(PATTERNS)] == spans
    assert any(s.kind == KINDS.index("random") for s in result[9])
    clean = {r.doc_id: r.text for r in redact(found).collect()}
    assert clean[0] is None and clean[5] == texts[5] and clean[6] == "😀 [assign]' token: short [assign]"


def test_random_tokens_among_ordinary_ones(spark):
    """Of planted tokens four in five are found; one in ten reports at most is ordinary."""
    rng = random.Random(4)
    words = "account history order customer backup report stream window filter cache session profile handler network".split()
    # Made up: random tokens stand for keys; names and paths are of ordinary words.
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    keys = [(letters + "0123456789", 40), (letters + "0123456789", 16), (letters, 40), (letters[:26] + "0123456789", 32), (letters[:26], 40)]
    names = ["getUserAccountById2FromCache{3}", "{0}_{1}_{2}_{3}", "usr/lib/{0}/{1}/{2}2", "2024-01-15-{0}-{1}-{3}", "{0}{1}{2}"]
    secret = ["".join(rng.choices(chars, k=n)) for chars, n in keys for _ in range(60)]
    plain = [x.format(*rng.sample(words, 3), rng.randrange(10**4)) for x in names for _ in range(200)]
    texts = [f"see {x} here" for x in secret + plain]
    found = {r.doc_id for r in find_secrets(docs(spark, texts)).where("size(secrets) > 0").collect()}
    hits = [sum(i in found for i in range(at, at + 60)) for at in range(0, 300, 60)]
    false = sum(i >= 300 for i in found)
    assert min(hits) >= 48 and 10 * false <= len(found), (hits, false)
    alone = find_secrets(docs(spark, texts[300:])).where("size(secrets) > 0").count()
    assert alone <= 2, alone


def test_languages_and_toxicity_on_unseen_texts(spark):
    rng = random.Random(2)
    words = {"aa": ["kala", "mira", "tova"], "bb": ["zug", "wurz", "krax"], "cc": ["éli", "oùa", "çem"]}
    rows = [(x, " ".join(rng.choices(words[x], k=12)), rng.randrange(2)) for x in words for _ in range(60)]
    # Made up: the word "vile" stands for an insult.
    rows = [(x, t + (" vile" if bad else " calm") + " end", bad) for x, t, bad in rows]
    table = spark.createDataFrame(rows, "lang string, text string, toxic int")
    fresh = spark.createDataFrame([("aa", "tova kala mira kala"), ("bb", "krax zug wurz"), ("cc", "çem éli oùa éli"), ("und", None), ("und", "12 !")], "want string, text string")
    result = predict_language(fresh, fit_language_model(table)).collect()
    assert [r.want for r in result] == [r.lang_pred for r in result] and all(0 <= r.score <= 1 for r in result)
    model = fit_toxicity_model(table)
    scores = [r.score for r in score_toxicity(docs(spark, ["mira vile tova", "mira calm tova", None, ""]), model).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > scores[1] and all(0 <= s <= 1 for s in scores)


def test_rare_languages_are_learned_beside_repeated_texts(spark):
    rng = random.Random(3)
    words = {"aa": ["kala", "mira", "tova"], "bb": ["zug", "wurz", "krax"], "cc": ["pim", "lop", "quy"]}
    rows = [("aa", " ".join(rng.choices(words["aa"], k=12))) for _ in range(3000)]
    rows += [("bb", " ".join(rng.choices(words["bb"], k=12)))] * 3000
    rows += [("cc", " ".join(rng.choices(words["cc"], k=12))) for _ in range(3)]
    model = fit_language_model(spark.createDataFrame(rows, "lang string, text string"), sample_rows=60)
    fresh = spark.createDataFrame([("aa", "tova kala mira kala"), ("bb", "krax zug wurz"), ("cc", "quy pim lop pim")], "want string, text string")
    assert [r.lang_pred for r in predict_language(fresh, model).orderBy("want").collect()] == ["aa", "bb", "cc"]


def test_shortages_go_to_siblings_first():
    tokens = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    assert leaf_budgets(tokens, {}, 400, 1) == {("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200}
    assert leaf_budgets(tokens, {("b",): 0}, 5000, 2) == {("a", "x"): 20, ("a", "y"): 2000, ("b", "z"): 0}


def test_each_leaf_reads_whole_epochs_and_a_prefix(spark):
    rows = [(i, "w " * 10, "s" if i < 20 else "t" if i < 400 else None, 5) for i in range(500)] + [(900, None, "s", 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, epoch int")
    mixed = mix_sources(table, ["source"], {}, 0.5, 4)
    taken = {r.source: r.n for r in mixed.where("text is not null").groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert taken == {"s": 80, "t": 85, None: 85}
    assert mix_sources(table.limit(0), ["source"], {}).collect() == []
