"""Licence templates against regular expressions, and documents against a plain count of phrases."""

import random
import re

import pytest

from wearwatch.llm.license_scan import compile_templates, document_licenses, find_licenses
from wearwatch.llm.license_templates import MENTIONS, NOTICES

SCHEMA = "doc_id long, text string, score string"


def words_of(text):
    folded = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def as_pattern(markup):
    """The template as an expression over words that each end in one space."""
    markup = re.sub("[A-Z]", lambda x: x[0].lower(), markup)
    parts = re.findall(r"\[|\]|\{\d+\}|\w+", markup)
    turned = {"[": "(?:", "]": ")?"}
    return "".join(turned.get(x) or (rf"(?:\S+ ){{0,{x[1:-1]}}}" if x[0] == "{" else x + " ") for x in parts)


def test_spans_equal_regular_expressions(spark):
    markups = ["a b c", "b [c [a]] b", "a {3} c b", "c [{2} a] a", "[a] b b"]
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices("abcd", k=rng.randrange(25))), "") for i in range(300)]
    for markup in markups:
        found = find_licenses(spark.createDataFrame(rows, SCHEMA), [], [("x", markup)]).collect()
        for (i, text, _), row in zip(rows, sorted(found, key=lambda r: r.doc_id)):
            words, spans = text.split(), []
            for start in range(len(words)):
                ends = [end for end in range(start + 1, len(words) + 1)
                        if re.fullmatch(as_pattern(markup), "".join(x + " " for x in words[start:end]))]
                if ends and (not spans or ends[-1] > spans[-1][1]):
                    spans.append((start, ends[-1]))
            inside = {at for start, end in spans for at in range(start, end)}
            assert [(s.start, s.end) for s in row.licenses] == spans, (markup, text)
            assert row.score == pytest.approx(len(inside) / max(1, len(words)))


def test_notices_need_their_mandatory_wording(spark):
    rows = []
    for i, (_, markup) in enumerate(NOTICES):
        full = re.sub(r"[\[\]]", " ", re.sub(r"\{\d+\}", "2", markup))
        bare = re.sub(r"\[[^\]]*\]", " ", re.sub(r"\{\d+\}", " ", markup))
        first, rest = words_of(bare)[0], " ".join(words_of(bare)[1:])
        rows += [(3 * i, f"Notice: {full} End", ""), (3 * i + 1, bare, ""), (3 * i + 2, f"{first} other {rest}", "")]
    result = find_licenses(spark.createDataFrame(rows, SCHEMA), []).collect()
    labels = {r.doc_id: [s.label for s in r.licenses] for r in result}
    for i, (label, _) in enumerate(NOTICES):
        assert labels[3 * i] == labels[3 * i + 1] == [label]
        assert labels[3 * i + 2] == []


def test_mentions_are_counted_at_every_place(spark, tmp_path):
    pieces = ["under the MIT License", "Apache-License (version 2.0)", "cc by-nc", "CC BY", "é", "word", "\n\n", "under", "the",
              "GNU General Public License, version 3"]
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(pieces, k=rng.randrange(12))), "") for i in range(200)]
    rows += [(1000, None, ""), (1001, "", ""), (1002, "under the mit license " * 20_000, ""), (1002, "under the", ""), (None, "cc by nc", "")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    result = {(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
              for r in document_licenses(spark, str(tmp_path)).collect()}
    expected = set()
    for i, text, _ in rows:
        words, places, labels = words_of(text), [], set()
        for label, phrase in MENTIONS:
            phrase = words_of(phrase)
            here = [at for at, word in enumerate(words) if word == phrase[0] and words[at : at + len(phrase)] == phrase]
            places += here
            labels |= {label} if here else set()
        ends = (min(places), max(places)) if places else (None, None)
        expected.add((i, len(words), len(places), *ends, ",".join(sorted(labels))))
    assert result == expected


def test_other_labels_join_the_mentioned_ones(spark, tmp_path):
    text = "Licensed under CC BY-NC 4.0 and the GNU General Public License, version 3."
    spark.createDataFrame([(1, text, "")], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    row = document_licenses(spark, str(tmp_path)).first()
    assert (row.base_labels, row.labels) == ("cc-by-nc", "cc-by-nc,gpl-3")
    assert row.score == pytest.approx(9 / 15)


def test_empty_table_and_bad_templates(spark):
    assert find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
    for markup in ("[a", "[a] {2}"):
        with pytest.raises(ValueError):
            compile_templates([markup])
