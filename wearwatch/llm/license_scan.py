"""Licence wording in texts, found by templates with optional and replaceable regions.

All templates are compiled into one automaton over words: a state is the set of places that a
reader may have reached in the templates. Texts are run through it from every word that can
open a template, all of them side by side, so a step costs one table lookup for all. A template
is accepted where its mandatory wording stands exactly, whatever fills the other regions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.llm import words as w
from wearwatch.llm.license_templates import MENTIONS, NOTICES

FOUND = "n_words bigint, score double, licenses array<struct<label:string,mention:boolean,start:bigint,end:bigint>>"

_FOLD = np.full(256, 0x20, dtype=np.uint8)
for _low, _high, _shift in ((0x30, 0x3A, 0), (0x61, 0x7B, 0), (0x41, 0x5B, 0x20), (0x80, 0x100, 0)):
    _FOLD[_low:_high] = np.arange(_low, _high) + _shift


def find_words(column: pa.Array) -> w.Words:
    """Words of letters, digits and all characters past ASCII, with A-Z folded."""
    data, offsets = w.text_buffers(column)
    plain = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(offsets), pa.py_buffer(_FOLD[data]))
    return w.find_words(plain)


@dataclass
class Template:
    """Words in order, None for any word; from place p, all of skips[p] are reached without a word."""

    words: list[str | None]
    skips: dict[int, set[int]]

    @classmethod
    def parse(cls, markup: str) -> Template:
        words, skips, opened = [], {}, []
        for part in re.findall(r"\[|\]|\{\d+\}|[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", markup):
            if part == "[":
                opened.append(len(words))
            elif part == "]":
                skips.setdefault(opened.pop(), set()).add(len(words))
            elif part[0] == "{":
                first = len(words)
                words += [None] * int(part[1:-1])
                for place in range(first, len(words)):
                    skips.setdefault(place, set()).add(len(words))
            else:
                words.append(re.sub("[A-Z]", lambda x: x[0].lower(), part))
        if opened:
            raise ValueError(f"a region of this template is not closed: {markup}")
        return cls(words, skips)

    def reached(self, place: int) -> set[int]:
        found, todo = set(), [place]
        while todo:
            at = todo.pop()
            if at not in found:
                found.add(at)
                todo += self.skips.get(at, ())
        return found


@dataclass
class Automaton:
    """States 0 (no template fits any more), 1 (start) and on; `step[state, word]` is the next.

    `hashes` are the sorted word hashes that templates name, word i + 1 in `step`; all others are word 0.
    `accepts[state]` lists the templates that may end there.
    """

    hashes: np.ndarray
    step: np.ndarray
    accepts: list[list[int]]


def compile_templates(markups: list[str]) -> Automaton:
    """One automaton for all templates; each needs at least one mandatory word."""
    templates = [Template.parse(x) for x in markups]
    known = sorted({x for t in templates for x in t.words if x})
    hashes = w.find_words(pa.array(known, pa.string())).hash
    order = np.argsort(hashes)
    code = {known[i]: at for at, i in enumerate(order, 1)}
    start = frozenset((i, p) for i, t in enumerate(templates) for p in t.reached(0))
    if any(p == len(templates[i].words) for i, p in start):
        raise ValueError("a template without mandatory words fits everywhere")
    states, queue, rows, accepts = {frozenset(): 0, start: 1}, [frozenset(), start], [], []
    for state in queue:  # grows with each new state
        moves: dict[str | None, set] = {None: set()}
        for i, place in state:
            if place < len(templates[i].words):
                after = {(i, p) for p in templates[i].reached(place + 1)}
                moves.setdefault(templates[i].words[place], set()).update(after)
        row = np.zeros(len(known) + 1, dtype=np.int32)
        for word, after in moves.items():
            after = frozenset(after | moves[None])
            if after not in states:
                states[after] = len(queue)
                queue.append(after)
            row[code[word] if word else slice(None)] = states[after]
        rows.append(row)
        accepts.append(sorted({i for i, p in state if p == len(templates[i].words)}))
    return Automaton(hashes[order], np.array(rows), accepts)


def _matches(automaton: Automaton, words: w.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template, first word and end of every match, from each start up to every possible end."""
    place = np.minimum(np.searchsorted(automaton.hashes, words.hash), len(automaton.hashes) - 1)
    code = np.where(automaton.hashes[place] == words.hash, place + 1, 0)
    ending = np.array([bool(x) for x in automaton.accepts])
    first = np.flatnonzero(automaton.step[1, code])
    state, end = np.ones(len(first), np.int32), first
    stop = words.first[words.doc[first] + 1]
    found = [np.empty((3, 0), np.int64)]
    while len(first):
        state = automaton.step[state, code[end]]
        end = end + 1
        done = ending[state]
        for value in np.unique(state[done]):
            here = state == value
            found += [np.array([np.full(here.sum(), i), first[here], end[here]]) for i in automaton.accepts[value]]
        on = (state > 0) & (end < stop)
        first, state, end, stop = first[on], state[on], end[on], stop[on]
    return tuple(np.concatenate(found, axis=1))


def _outermost(group: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Positions of the spans that lie in no other span of their group."""
    order = np.lexsort((-end, start, group))
    group, end = group[order], end[order]
    lift = group * (int(end.max(initial=0)) + 1)  # keeps the groups' ends apart
    far = np.maximum.accumulate(end + lift)
    keep = np.ones(len(order), dtype=bool)
    keep[1:] = (end + lift)[1:] > far[:-1]
    return order[keep]


def _scan(labels: list[str], n_mentions: int, automaton: Automaton) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            words = find_words(batch.column("text"))
            template, start, end = _matches(automaton, words)
            # Each mention stands for itself; a notice inside a longer one is a part of that.
            keep = _outermost(np.minimum(template, n_mentions), start, end)
            keep = keep[np.lexsort((template[keep], start[keep]))]
            template, start, end = template[keep], start[keep], end[keep]
            change = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, end, -1)
            inside = w.per_text(np.cumsum(change[:-1]) > 0, words.first)
            offset = words.first[words.doc[start]]
            spans = pa.StructArray.from_arrays(
                [
                    pa.array([labels[i] for i in template], pa.string()),
                    pa.array(template < n_mentions),
                    pa.array(start - offset),
                    pa.array(end - offset),
                ],
                names=["label", "mention", "start", "end"],
            )
            bounds = np.searchsorted(start, words.first).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(words.counts.astype(np.int64)),
                    pa.array(inside / np.maximum(words.counts, 1)),
                    pa.ListArray.from_arrays(pa.array(bounds), spans),
                ],
                names=["doc_id", "n_words", "score", "licenses"],
            )

    return run


def find_licenses(
    documents: DataFrame, mentions: list[tuple[str, str]] = MENTIONS, notices: list[tuple[str, str]] = NOTICES
) -> DataFrame:
    """Licence wording in every text of (doc_id, text), by (label, markup) templates.

    Returns one row per input row: doc_id; n_words; score, the share of words that stand in
    licence wording; licenses, all spans found as label, mention, start and end (words from 0,
    end exclusive) in reading order. Every place of a mention counts. Of notices, spans inside
    longer ones are left out. Null texts are empty, and empty texts have score 0. Repeated rows
    are scanned each. Other columns are ignored.
    """
    known = [*mentions, *notices]
    automaton = compile_templates([markup for _, markup in known])
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    run = _scan([label for label, _ in known], len(mentions), automaton)
    return texts.mapInArrow(run, f"doc_id bigint, {FOUND}")


def document_licenses(spark, tables_dir: str) -> DataFrame:
    """Per document: licences mentioned or granted, and where its mentions begin and end."""

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")

    found = find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    base = F.filter("licenses", lambda x: x.mention)
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(base["start"]).alias("first_word"),
        F.array_max(base["start"]).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        "score",
    )
