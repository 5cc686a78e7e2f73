"""URL verdicts, reply trees and their formatted text."""

import random

from pyspark.sql import functions as F

from wearwatch.llm.chat_format import format_reply_trees, read_turns
from wearwatch.llm.url_filter import judge_urls


def test_longest_rule_decides(spark):
    urls = [
        "http://a.example.com/en/1", "https://www.EXAMPLE.com/en/2", "http://b.com/x", "http://b.com", "ftp://x.net/es/",
        "http://xexample.com/en/1", None, "", "no scheme", "://", "http://x.org?u=http://a.com/", "http://x.net/esp",
    ]
    rows = [(i, u, "x", 1) for i, u in enumerate(urls)] + [(0, urls[0], "x", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, template string, pages int")
    result = {r.page_id: r for r in judge_urls(pages).collect()}
    assert [(result[i].host, result[i].path, result[i].rule) for i in range(12)] == [
        ("a.example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/2", "www.example.com/en/"),
        ("b.com", "/x", "com/"), ("b.com", "", None), ("x.net", "/es/", "net/es/"), ("xexample.com", "/en/1", "com/"),
        ("", "", None), ("", "", None), ("", "", None), ("", "", None), ("x.org", "", None), ("x.net", "/esp", None)]
    assert judge_urls(pages).count() == 13
    assert {r.verdict for r in result.values()} == {"allow", "block"}
    assert judge_urls(pages.limit(0)).collect() == []


def test_template_is_blocked_by_its_labelled_pages(spark):
    rows = [(i, f"http://shop.net/{'ad' if i % 2 else 'item'}/{i}/x{i}") for i in range(200)]
    rules = [("shop.net/ad/1", "block"), ("shop.net/item/1", "allow")]
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()
    assert judged and all((r.verdict == "block") == r.path.startswith("/ad/") for r in judged)


def test_labels_of_other_hosts_do_not_block(spark):
    urls = [f"http://a.com/en/{i}" for i in range(60)] + [f"http://{x}.org/en/{i}" for x in "bc" for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = judge_urls(pages, [("a.com/en/", "block")]).collect()
    assert {(r.host, r.verdict) for r in judged} == {("a.com", "block"), ("b.org", "allow"), ("c.org", "allow")}


def test_sections_without_labels_are_not_judged_by_others(spark):
    sections = {"es": 9, "fr": 9, "de": 3, "en": 9} | {f"{x}{x}": 40 for x in "abcdefghijklmnopqrstuvwxy"}
    urls = [f"http://a.net/{s}/{i}" for s, n in sections.items() for i in range(n)]
    urls += [f"http://b.net/{s}/{i}" for s in ("es", "fr", "de") for i in range(4)]
    urls += [f"http://c.net/user/{u}/{i}" for u in range(9) for i in range(9)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = judge_urls(pages, [("net/es/", "block"), ("net/fr/", "block"), ("c.net/user/6/", "block")]).collect()
    assert len(judged) == len(urls) and all((r.verdict == "block") == (r.rule is not None) for r in judged)


def test_urls_that_differ_in_a_late_segment(spark):
    urls = [f"http://a.net/1/2/3/4/5/{x}/{i}" for x in ("ad", "item") for i in range(100, 200)]
    urls += ["http://a.net/1/2/3/4/5/other" + "/x" * 3000, "http://b.net" + "/x" * 3000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("a.net/1/2/3/4/5/ad/11", "block"), ("a.net/1/2/3/4/5/item/11", "allow")]
    judged = judge_urls(pages, rules).collect()
    assert len(judged) == len(urls) and all((r.verdict == "block") == ("/ad/" in r.path) for r in judged)


def test_best_branch_and_reversible_text(spark):
    # Made up: texts and roles that imitate the markers.
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "a<||b<|", None, "<|n|>\n", "é😀" * 5000]
    rows = [(1, 1, None, "user", texts[0], 0.0), (1, 2, 1, "assistant", texts[1], 1.0), (1, 3, 1, "assistant", "worse", 0.5),
            (1, 4, 2, "us\ner<|", texts[2], 1.0), (1, 5, 4, None, texts[3], 1.0), (1, 6, 5, "assistant", texts[4], None),
            (2, 7, 99, "user", "parent missing", None), (None, 1, None, "user", "no id", 1.0)]
    messages = spark.createDataFrame(rows, "conv_id long, id long, parent long, role string, text string, score double")
    result = {r.conv_id: r for r in format_reply_trees(messages).withColumn("turns", read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in result[1].turns] == [
        ("user", texts[0]), ("assistant", texts[1]), ("us\ner<|", ""), ("", texts[3]), ("assistant", texts[4])]
    loss = [result[1].formatted[s.start : s.end].replace("<||", "<|") for s in result[1].loss]
    assert loss == [texts[1], texts[4]]
    assert [tuple(t) for t in result[2].turns] == [("user", "parent missing")]
    assert [tuple(t) for t in result[None].turns] == [("user", "no id")]
    assert format_reply_trees(messages, branches=2).where("conv_id = 1").count() == 2
    assert format_reply_trees(messages.limit(0)).collect() == []


def test_branches_equal_plain_search(spark):
    rng = random.Random(6)
    rows = []
    for tree in range(12):
        parents = {i: rng.choice([None, 500, *range(max(0, i - 4), i)]) if i else None for i in range(rng.randrange(1, 40))}
        rows += [(tree, i, p, rng.choice(["user", "assistant"]), f"t{i}", float(rng.randrange(4))) for i, p in parents.items()]
    rows += [(3, 0, None, "zz", "repeated id", 9.0), (3, None, 0, "user", "no id", 9.0), (3, 70, 71, "user", "circle", 9.0), (3, 71, 70, "user", "circle", 9.0)]
    schema = "conv_id long, id long, parent long, role string, text string, score double"
    found = format_reply_trees(spark.createDataFrame(rows, schema), branches=3).withColumn("turns", read_turns(F.col("formatted"))).collect()
    result = {(r.conv_id, r.branch): [tuple(t) for t in r.turns] for r in found}
    want = {}
    for tree in range(12):
        known = {r[1]: r for r in rows if r[0] == tree and r[1] is not None and r[4] != "circle" and r[3] != "zz"}
        paths = []
        for end in set(known) - {r[2] for r in known.values()}:
            path = [known[end]]
            while path[0][2] in known:
                path.insert(0, known[path[0][2]])
            paths.append((-sum(r[5] for r in path) / len(path), -len(path), end, [(r[3], r[4]) for r in path]))
        want |= {(tree, k): path[3] for k, path in enumerate(sorted(paths)[:3], 1)}
    assert result == want
    assert all(r.formatted[s.start : s.end].startswith("t") for r in found for s in r.loss)
