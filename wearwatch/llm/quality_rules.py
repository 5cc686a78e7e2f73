"""Text quality rules, run as a cascade in the order that rejects most for its cost.

Every rule looks at one measure of a text and rejects it beyond a limit. On a bounded sample
each rule is timed and its rejections are counted. The cascade then runs the rules by
rejections per second, and each rule sees only the texts that all earlier ones passed. The
order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.llm import words as w

SAMPLE_ROWS = 2000
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
_LEAD = np.arange(256) & 0xC0 != 0x80
_PLAIN = np.isin(np.arange(256), np.r_[0x21:0x41, 0x5B:0x61, 0x7B:0x80])


def _between(marks: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.zeros(len(marks) + 1, dtype=np.int64)
    np.cumsum(marks, out=total[1:])
    return total[end] - total[start]


def _part(words: w.Words, alive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the words of the chosen texts, and the place of each word's text among them."""
    counts = words.counts[alive]
    place = np.repeat(np.arange(len(alive)), counts)
    step = np.arange(len(place)) - np.repeat(np.cumsum(counts) - counts, counts)
    return words.first[alive][place] + step, place


def many_symbols(words: w.Words, alive: np.ndarray) -> np.ndarray:
    """More than one markup symbol for every ten words."""
    found = _between(_SYMBOL[words.data], words.offsets[alive], words.offsets[alive + 1])
    return 10 * found > words.counts[alive]


def stuttering(words: w.Words, alive: np.ndarray) -> np.ndarray:
    """More than a fifth of the words equal the word before."""
    at, place = _part(words, alive)
    again = (place[1:] == place[:-1]) & (words.hash[at[1:]] == words.hash[at[:-1]])
    return 5 * np.bincount(place[1:][again], minlength=len(alive)) > words.counts[alive]


def odd_word_length(words: w.Words, alive: np.ndarray) -> np.ndarray:
    """A mean word length under 2 or over 15 characters."""
    at, place = _part(words, alive)
    chars = _between(_LEAD[words.data], words.start[at], words.end[at])
    total = np.bincount(place, weights=chars, minlength=len(alive))
    return (total < 2 * words.counts[alive]) | (total > 15 * words.counts[alive])


def few_letters(words: w.Words, alive: np.ndarray) -> np.ndarray:
    """More than half of the words consist of digits and punctuation alone."""
    at, place = _part(words, alive)
    plain = _between(_PLAIN[words.data], words.start[at], words.end[at])
    without = plain == words.end[at] - words.start[at]
    return 2 * np.bincount(place[without], minlength=len(alive)) > words.counts[alive]


RULES: dict[str, Callable[[w.Words, np.ndarray], np.ndarray]] = {
    "many_symbols": many_symbols,
    "stuttering": stuttering,
    "odd_word_length": odd_word_length,
    "few_letters": few_letters,
}


def _repeated_lines(words: w.Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, counted for each text."""
    breaks = np.flatnonzero(words.data == 0x0A)
    bounds = np.unique(np.r_[words.offsets, breaks, breaks + 1])
    start, end = bounds[:-1], bounds[1:]
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    doc = np.searchsorted(words.offsets, start, "right") - 1
    lines = w.in_text(doc, w.span_hashes(words.data, start, end))
    _, first = np.unique(lines, return_index=True)
    n_texts = len(words.offsets) - 1
    return np.bincount(doc, minlength=n_texts) - np.bincount(doc[first], minlength=n_texts)


def _measure(rules: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            words = w.find_words(batch.column("text"))
            at, code = w.windows(words, REPEAT_WINDOW)
            again = w.repeated(w.in_text(words.doc[at], code))
            repeat = w.per_text(w.covered(len(words.hash), at[again], REPEAT_WINDOW), words.first)
            failed = (words.counts < MIN_WORDS) | (100 * repeat > MAX_REPEATED_PERCENT * words.counts)
            alive = np.flatnonzero(~failed)
            for name in rules:
                alive = alive[~RULES[name](words, alive)]
            kept = np.zeros(batch.num_rows, dtype=bool)
            kept[alive] = True
            symbols = _between(_SYMBOL[words.data], words.offsets[:-1], words.offsets[1:])
            chars = w.per_text(_between(_LEAD[words.data], words.start, words.end), words.first)
            columns = [words.counts, chars, symbols, _repeated_lines(words), repeat]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in columns), pa.array(failed), pa.array(kept)],
                names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
            )

    return run


def _try_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seconds and rejections of every rule on all texts."""
    for batch in w.slices(batches):
        words = w.find_words(batch.column("text"))
        alive = np.flatnonzero(words.counts >= MIN_WORDS)
        for name, rule in RULES.items():
            began = time.perf_counter()
            rejected = int(rule(words, alive).sum())
            yield pa.RecordBatch.from_pydict(
                {"rule": [name], "seconds": [time.perf_counter() - began], "rejected": [rejected]}
            )


def rule_order(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on about `sample_rows` texts chosen by hash, best first.

    Hashes alone are ranked; each task then reads the chosen texts where they lie.
    """
    place = F.xxhash64("doc_id", F.length("text"), F.lit(5))
    first = documents.select(place.alias("place")).orderBy("place").limit(sample_rows)
    sample = documents.where(place <= first.agg(F.max("place")).first()[0]).select("text")
    cost = sample.mapInArrow(_try_rules, "rule string, seconds double, rejected bigint")
    total = cost.groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"))
    worth = {r.rule: r.rejected / max(r.seconds, 1e-9) for r in total.collect()}
    return sorted(RULES, key=lambda name: -worth.get(name, 0.0))


def judge_quality(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Measures and verdict of each text.

    Takes doc_id and text, ignores other columns. Returns one row per input row: doc_id,
    n_words, word_chars, n_symbols, n_dup_lines (lines that equal an earlier line),
    n_repeat_words (words in runs of `REPEAT_WINDOW` words that the text holds twice or more),
    base_failed (fewer than `MIN_WORDS` words, or over `MAX_REPEATED_PERCENT` per cent repeated
    words) and kept (no base rule and no rule of the cascade rejects the text).

    Null and empty texts have no words and fail. Rows without doc_id are judged like others.
    """
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return docs.mapInArrow(
        _measure(rule_order(docs, sample_rows)),
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean",
    )


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
