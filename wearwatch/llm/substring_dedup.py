"""Removal of word passages that an earlier document already holds.

Any run of `WINDOW` words that also stands in a document with a smaller id is removed.
Comparing every window of a corpus is expensive, so the search goes in two steps:

1. Shorter windows, the anchors, are hashed only at positions whose remainder modulo
   `PERIOD` lies in `COVER`. `COVER` is a difference cover: for any two remainders there is
   a shift below `PERIOD` that takes both into it. Two equal runs of `WINDOW` words thus
   always share an anchor that both documents hash, wherever the runs start.
2. Around anchors that two documents share, the match is extended: the full windows there
   are hashed and compared, and the smallest document that holds a window keeps it.

Hashes travel in lists, one row for each slice of texts and hash bucket, which takes about
a third of the space of a row per hash. The texts are shuffled once by document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.llm import words as w

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1

PACKED = "bucket int, doc array<bigint>, pos array<int>, code array<bigint>"
PACKED_ANCHORS = PACKED.replace("code array<bigint>", "code array<int>")
FOUND = "part int, doc array<bigint>, pos array<int>"
MARKS = "doc_id bigint, pos array<int>"


def _lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def _pack(doc: np.ndarray, pos: np.ndarray, code: np.ndarray, buckets: int, short: bool = False) -> pa.RecordBatch:
    """One row per hash bucket with the documents, positions and hashes that fall in it.

    `short` keeps the lower half of the hashes; the bucket stands for a part of the other.
    """
    bucket = ((code >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    bounds = _runs(bucket)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(bucket[bounds[:-1]]),
            _lists(doc[order], bounds, pa.int64()),
            _lists(pos[order], bounds, pa.int32()),
            _lists(code[order].astype(np.uint32).view(np.int32), bounds, pa.int32())
            if short
            else _lists(code[order].view(np.int64), bounds, pa.int64()),
        ],
        names=["bucket", "doc", "pos", "code"],
    )


def _anchors(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    in_cover = np.isin(np.arange(PERIOD), COVER)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            words = w.find_words(batch.column("text"))
            at, code = w.windows(words, ANCHOR)
            pos = at - words.first[words.doc[at]]
            keep = in_cover[pos % PERIOD]
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield _pack(ids[words.doc[at[keep]]], pos[keep], code[keep], buckets, short=True)

    return emit


def _extensions(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hashes of the full windows that hold a shared anchor."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            words = w.find_words(batch.column("text"))
            shared = _marked(batch.column("pos"), words)
            earliest = np.maximum(shared - (PERIOD - 1), words.first[words.doc[shared]])
            near = np.zeros(len(words.hash) + 1, dtype=np.int32)
            np.add.at(near, earliest, 1)
            np.add.at(near, shared + 1, -1)
            at, code = w.windows(words, WINDOW)
            keep = np.cumsum(near)[at] > 0
            at, code = at[keep], code[keep]
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield _pack(ids[words.doc[at]], at - words.first[words.doc[at]], code, buckets)

    return emit


def _marked(column: pa.Array, words: w.Words) -> np.ndarray:
    """Word indexes of a column of position lists; positions beyond a text are ignored."""
    at = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    doc = np.repeat(np.arange(len(column)), at)
    pos = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    inside = pos < words.counts[doc]
    return words.first[doc[inside]] + pos[inside]


def _columns(rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [rows.column(x).combine_chunks().flatten().to_numpy(zero_copy_only=False) for x in names]


def _runs(values: np.ndarray) -> np.ndarray:
    """Bounds of the runs of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1], True]) if len(values) else np.zeros(1, int)


def _find_copies(earlier_only: bool, parts: int) -> Callable[[pa.Table], pa.Table]:
    """Positions whose hash another document holds, or only those that an earlier one holds.

    They come in one row for each of `parts` groups of documents.
    """

    def find(rows: pa.Table) -> pa.Table:
        doc, pos, code = _columns(rows, "doc", "pos", "code")
        order = np.argsort(code)
        by_doc, code = doc[order], code[order]
        starts = np.flatnonzero(np.r_[True, code[1:] != code[:-1]])
        sizes = np.diff(np.r_[starts, len(code)])
        least = np.repeat(np.minimum.reduceat(by_doc, starts), sizes)
        hit = by_doc > least
        if not earlier_only:
            hit |= np.repeat(np.maximum.reduceat(by_doc, starts), sizes) > by_doc
        doc, pos = doc[order[hit]], pos[order[hit]]
        part = (w.mix(doc.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part)
        bounds = _runs(part[order])
        return pa.table(
            {
                "part": part[order][bounds[:-1]],
                "doc": _lists(doc[order], bounds, pa.int64()),
                "pos": _lists(pos[order], bounds, pa.int32()),
            }
        )

    return find


def _by_document(rows: pa.Table) -> pa.Table:
    doc, pos = _columns(rows, "doc", "pos")
    order = np.argsort(doc)
    bounds = _runs(doc[order])
    return pa.table({"doc_id": doc[order][bounds[:-1]], "pos": _lists(pos[order], bounds, pa.int32())})


def _copies(packed: DataFrame, earlier_only: bool, parts: int) -> DataFrame:
    """Documents with the positions that `_find_copies` finds in them."""
    found = packed.groupBy("bucket").applyInArrow(_find_copies(earlier_only, parts), FOUND)
    return found.groupBy("part").applyInArrow(_by_document, MARKS)


def _rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in w.slices(batches):
        words = w.find_words(batch.column("text"))
        gone = w.covered(len(words.hash), _marked(batch.column("pos"), words), WINDOW)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(words.counts.astype(np.int64)),
                pa.array(w.per_text(gone, words.first)),
                w.joined(words, ~gone),
            ],
            names=["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(documents: DataFrame, buckets: int | None = None) -> DataFrame:
    """Remove words in runs of `WINDOW` words that also start in a document with a smaller id.

    Words are runs of characters other than space and 0x09 to 0x0D. Takes doc_id and text,
    ignores other columns. Returns one row per input row: doc_id, n_words, n_removed and
    kept_text, the kept words joined by one space.

    Null or empty texts have no words and give an empty kept_text. Texts shorter than a window
    lose nothing. A run repeated inside one document only is kept. Rows without doc_id are not
    compared. Rows that share a doc_id count as one document: what is removed from one of
    them is removed at the same positions from the others.

    `buckets`: groups of hashes, each handled in one task's memory; as many as
    shuffle partitions unless given.
    """
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = buckets or partitions
    known = docs.where("doc_id is not null")
    anchors = _copies(known.mapInArrow(_anchors(buckets), PACKED_ANCHORS), earlier_only=False, parts=buckets)
    # A left join like the last one, so that both read the same shuffled texts.
    extended = docs.join(anchors, "doc_id", "left").mapInArrow(_extensions(buckets), PACKED)
    repeated = _copies(extended, earlier_only=True, parts=buckets)
    return docs.join(repeated, "doc_id", "left").mapInArrow(
        _rest, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"
    )


def removed_passages(spark, tables_dir: str) -> DataFrame:
    """Per document: its words, how many an earlier document repeats, and a digest of the rest."""
    rest = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return rest.select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256")
    )
