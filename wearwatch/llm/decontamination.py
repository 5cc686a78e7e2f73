"""Search for benchmark items inside documents.

A document holds an item when it contains at least `PERCENT` per cent of the item's shingles
(runs of five words, A-Z folded; an item of fewer words is one run of its own length). A short item and a long document have a tiny Jaccard
similarity, so the search asks for containment: each item keeps so many of its smallest shingle
hashes that any document with the required share must meet one of them. Hits are verified by counting the
item's exact shingles in the document.

Items go to the tasks in blocks of at most `BLOCK_SHINGLES` shingles, so memory stays bounded
for any number of items; each block is one pass over the documents, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.llm import words as w
from wearwatch.llm.ngram_join import SHINGLE

PERCENT = 80
BLOCK_SHINGLES = 1_000_000
BLOCK_CHARS = 8 * BLOCK_SHINGLES
FILTER_BITS = 20


@dataclass
class ItemBlock:
    """Items with their shingles (`code` from `first[i]` to `first[i + 1]`) and sketch hashes.

    `sizes` are the lengths in words that the shingles have.
    """

    item_id: np.ndarray
    code: np.ndarray
    first: np.ndarray
    key: np.ndarray
    key_item: np.ndarray
    sizes: list[int]


def _runs(words: w.Words, sizes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, hash and length of every distinct run of so many words, ordered by text."""
    found = [w.windows(words, size) for size in sizes]
    row = np.concatenate([words.doc[at] for at, _ in found])
    code = np.concatenate([code for _, code in found])
    size = np.repeat(sizes, [len(at) for at, _ in found])
    _, keep = np.unique(w.in_text(row, code), return_index=True)
    keep = keep[np.argsort(row[keep], kind="stable")]
    return row[keep], code[keep], size[keep]


def _block(ids: list[int], texts: list[str]) -> ItemBlock:
    words = w.find_words(pa.array(texts, pa.string()), lower=True)
    row, code, size = _runs(words, list(range(1, SHINGLE + 1)))
    own = size == np.minimum(words.counts, SHINGLE)[row]
    row, code, sizes = row[own], code[own], np.unique(size[own]).tolist() or [SHINGLE]
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    counts = np.bincount(row, minlength=len(ids))
    first = np.r_[0, np.cumsum(counts)]
    sketch_size = counts - (PERCENT * counts + 99) // 100 + 1
    keep = np.arange(len(code)) - first[row] < sketch_size[row]
    by_key = np.argsort(code[keep], kind="stable")
    return ItemBlock(np.array(ids, np.int64), code, first, code[keep][by_key], row[keep][by_key], sizes)


def _item_blocks(items: DataFrame) -> Iterator[ItemBlock]:
    ids: list[int] = []
    texts: list[str] = []
    size = 0
    for item in items.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        ids.append(item.item_id)
        texts.append(item.text)
        size += len(item.text)
        if size >= BLOCK_CHARS:
            yield _block(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield _block(ids, texts)


def _contained(block: ItemBlock, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, item index and number of shared shingles of every item found."""
    row, code, _ = _runs(w.find_words(column, lower=True), block.sizes)
    probe = np.zeros(1 << FILTER_BITS, dtype=bool)
    shift = np.uint64(64 - FILTER_BITS)
    probe[block.key >> shift] = True
    near = np.flatnonzero(probe[code >> shift])
    low = np.searchsorted(block.key, code[near], "left")
    hits = np.searchsorted(block.key, code[near], "right") - low
    at = np.repeat(low, hits) + np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits)
    pairs = np.unique(np.stack([np.repeat(row[near], hits), block.key_item[at]], axis=1), axis=0)
    text, item = pairs[:, 0], pairs[:, 1]
    counts = np.diff(block.first)[item]
    pair = np.repeat(np.arange(len(item)), counts)
    place = block.first[item][pair] + np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts)
    held = np.isin(w.in_text(text[pair], block.code[place]), w.in_text(row, code))
    shared = np.bincount(pair[held], minlength=len(item))
    found = 100 * shared >= PERCENT * counts
    return text[found], item[found], shared[found]


def _search(block: ItemBlock) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            text, item, shared = _contained(block, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(text)),
                    pa.array(block.item_id[item]),
                    pa.array(shared.astype(np.int64)),
                    pa.array(np.diff(block.first)[item].astype(np.int64)),
                ],
                names=["doc_id", "item_id", "n_shared", "n_shingles"],
            )

    return run


def _without(block: ItemBlock) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            clean = np.ones(batch.num_rows, dtype=bool)
            clean[_contained(block, batch.column("text"))[0]] = False
            yield batch.filter(pa.array(clean))

    return run


def find_benchmark_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold an item: doc_id, item_id, n_shared and n_shingles of the item.

    Takes doc_id and text, and item_id and text; other columns are ignored. Null, empty and
    white-space texts hold nothing and are never found. An item of fewer than five words is found
    wherever its words follow each other, so a single common word is found in many texts. Rows without doc_id are reported with a
    null doc_id; repeated rows are reported once each.
    """
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = "doc_id bigint, item_id bigint, n_shared bigint, n_shingles bigint"
    found = [docs.mapInArrow(_search(block), schema) for block in _item_blocks(items)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no item, with all their columns."""
    for block in _item_blocks(items):
        documents = documents.mapInArrow(_without(block), documents.schema)
    return documents


def contaminated_documents(spark, tables_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_benchmark_items(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
