"""Near-duplicate documents: Jaccard similarity of word shingles, grouped into components.

Two documents link when their sets of shingles (runs of `SHINGLE` words, A-Z folded) have a
similarity of at least `PERCENT` per cent. Documents with equal sets form one class, and only
one text of each class is compared further.

Classes meet in tiles: the smallest values of `ROWS` hash functions over a set form a tile
key, and each set has `TILES` keys. Two sets at the threshold share no tile with a chance of
(1 - 0.8 ** ROWS) ** TILES, below one in a million; every meeting is decided by the exact
shingle sets. Only links that join separate components matter, so pairs are tried in steps:

1. each class with the smallest class that it meets in any tile;
2. in tiles that still hold separate components, each class with one member of the tile;
3. in tiles that are still split, all pairs of separate components whose sizes fit. Tiles are
   cut into size bands there, and large bands into blocks that meet in pairs. Hashed bitmaps
   bound the overlap from above, so few pairs of unlike texts reach the exact comparison of
   sorted shingles. Each link found joins two components at once, and their other pairs are
   skipped.

A block thus returns fewer links than it has members, however many of its pairs are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.llm import words as w
from wearwatch.llm.components import connected_components
from wearwatch.llm.saved import saved

SHINGLE = 5
PERCENT = 80
ROWS = 4
TILES = 28
BAND = 1.01 * 100 / PERCENT
BITS = 4096
BLOCK = 128
BLOCK_SHINGLES = 1 << 19
SKETCH = "doc_id bigint, text_key bigint, n_shingles bigint, class bigint, tiles array<bigint>"

_SEEDS = np.random.default_rng(11).integers(1, 2**63, ROWS * TILES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every distinct shingle, ordered by text.

    A text with fewer than `SHINGLE` words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = w.find_words(column, lower=True)
    at, code = w.windows(words, SHINGLE)
    row = words.doc[at]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(words.counts == size)
        if len(short):
            first = words.first[short]
            whole = words.hash[first].copy()
            for step in range(1, size):
                whole = whole * w.WORD_BASE + words.hash[first + step]
            row, code = np.r_[row, short], np.r_[code, w.mix(whole + np.uint64(size))]
    _, keep = np.unique(w.in_text(row, code), return_index=True)
    keep = keep[np.argsort(row[keep], kind="stable")]
    return row[keep], code[keep]


def _set_hash(row: np.ndarray, code: np.ndarray, n_texts: int) -> np.ndarray:
    """A hash of each text's shingle set, 0 for an empty one."""
    counts = np.bincount(row, minlength=n_texts)
    full = np.flatnonzero(counts)
    whole = np.zeros(n_texts, dtype=np.uint64)
    if len(full):
        total = np.add.reduceat(w.mix(code), np.searchsorted(row, full))
        whole[full] = w.mix(total + counts[full].astype(np.uint64))
    return whole


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, hash of the whole set, and tile keys of each document."""
    for batch in w.slices(batches):
        row, code = shingle_sets(batch.column("text"))
        counts = np.bincount(row, minlength=batch.num_rows)
        full = np.flatnonzero(counts)
        starts = np.searchsorted(row, full)
        tiles = np.zeros((len(full), TILES), dtype=np.uint64)
        if len(full):
            for i, seed in enumerate(_SEEDS):
                least = np.minimum.reduceat((code ^ (code >> np.uint64(29))) * seed, starts)
                tiles[:, i // ROWS] = w.mix(tiles[:, i // ROWS] + least + np.uint64(i // ROWS))
        bounds = np.r_[0, np.cumsum(counts > 0)] * TILES
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array(counts.astype(np.int64)),
                pa.array(_set_hash(row, code, batch.num_rows).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tiles.ravel().view(np.int64))),
            ],
            names=["doc_id", "text_key", "n_shingles", "class", "tiles"],
        )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs of texts that link."""
    for batch in w.slices(batches, "text_a"):
        row_a, code_a = shingle_sets(batch.column("text_a"))
        row_b, code_b = shingle_sets(batch.column("text_b"))
        common = np.isin(w.in_text(row_a, code_a), w.in_text(row_b, code_b))
        size = [np.bincount(row, minlength=batch.num_rows) for row in (row_a, row_b, row_a[common])]
        linked = 100 * size[2] >= PERCENT * (size[0] + size[1] - size[2])
        yield batch.select(["a", "b"]).filter(pa.array(linked))


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted shingle hashes of each class."""
    for batch in w.slices(batches):
        row, code = shingle_sets(batch.column("text"))
        code = code[np.lexsort((code, row))].view(np.int64)
        bounds = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
        codes = pa.ListArray.from_arrays(pa.array(bounds), pa.array(code))
        yield pa.RecordBatch.from_arrays([batch.column("class"), codes], names=["class", "codes"])


def _block_links(key: np.ndarray, label: np.ndarray, home: np.ndarray, side: np.ndarray, codes: list) -> list:
    """Links that join two components in one pair of blocks.

    `side` tells the two blocks apart; within one block all are on side 2 and meet each other.
    A class stands in its own size band, its home, and in the next. Two classes of one band meet
    in both, so a pair counts only where one of them is at home.
    """
    size = np.array([len(x) for x in codes])
    bits = np.zeros((len(key), BITS), dtype=bool)
    for i, code in enumerate(codes):
        bits[i, code.view(np.uint64) % np.uint64(BITS)] = True
    bits = np.packbits(bits, axis=1).view(np.uint64)
    found = []
    for i in range(0, len(key), BLOCK):
        for j in range(i, len(key), BLOCK):
            x, y = slice(i, i + BLOCK), slice(j, j + BLOCK)
            small = np.minimum(size[x][:, None], size[y])
            large = np.maximum(size[x][:, None], size[y])
            wanted = (label[x][:, None] != label[y]) & (home[x][:, None] | home[y])
            wanted &= (side[x][:, None] != side[y]) | (side[y] == 2)
            a, b = np.nonzero(wanted & (100 * small >= PERCENT * large))
            a, b = a + i, b + j
            only_a = np.bitwise_count(bits[a] & ~bits[b]).sum(axis=1, dtype=np.int64)
            only_b = np.bitwise_count(bits[b] & ~bits[a]).sum(axis=1, dtype=np.int64)
            overlap = np.minimum(size[a] - only_a, size[b] - only_b)
            near = 100 * overlap >= PERCENT * (size[a] + size[b] - overlap)
            for a, b in zip(a[near].tolist(), b[near].tolist()):
                if label[a] != label[b]:
                    common = len(np.intersect1d(codes[a], codes[b], assume_unique=True))
                    if 100 * common >= PERCENT * (size[a] + size[b] - common):
                        found.append((key[a], key[b]))
                        label[label == label[b]] = label[a]
    return found


def _tile_links(rows: pa.Table) -> pa.Table:
    """Links between separate components in every pair of blocks that this task holds."""
    group = ("tile", "band", "low", "high")
    rows = rows.sort_by([(x, "ascending") for x in (*group, "label", "class")])
    change = np.zeros(max(0, len(rows) - 1), dtype=bool)
    for name in group:
        change |= np.diff(rows.column(name).to_numpy()) != 0
    key, label, home, side = (rows.column(x).to_numpy().copy() for x in ("class", "label", "home", "side"))
    column = rows.column("codes").combine_chunks()
    codes = np.split(column.flatten().to_numpy(), column.offsets.to_numpy()[1:-1] - column.offsets[0].as_py())
    bounds = np.r_[0, np.flatnonzero(change) + 1, len(rows)]
    found = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        if label[lo] != label[hi - 1]:
            found += _block_links(*(x[lo:hi] for x in (key, label, home, side, codes)))
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _exact_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    a = texts.select(F.col("class").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("class").alias("b"), F.col("text").alias("text_b"))
    return saved(pairs.distinct().join(a, "a").join(b, "b").mapInArrow(_compare, "a bigint, b bigint"))


def _labelled(tiles: DataFrame, links: DataFrame) -> DataFrame:
    """Tile members with their component so far; only tiles that hold several components."""
    labels = connected_components(links).withColumnRenamed("id", "class")
    named = tiles.join(labels, "class", "left").withColumn("label", F.coalesce("label", "class"))
    split = named.groupBy("tile").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    return saved(named.join(split.where("low != high").select("tile"), "tile"))


def _blocks(split: DataFrame, sizes: DataFrame) -> DataFrame:
    """Members of split tiles by size band and pair of blocks (low, high), for bands with several components.

    A block holds about `BLOCK_SHINGLES` shingles or one longer text, so a tile of any size
    becomes many small comparisons.
    """
    band = F.floor(F.log(BAND, F.col("n_shingles")))
    members = split.join(sizes, "class").withColumn("home", F.explode(F.array(F.lit(True), F.lit(False))))
    members = members.withColumn("band", F.when(F.col("home"), band).otherwise(band + 1))
    bands = members.groupBy("tile", "band").agg(
        F.min("label").alias("one"),
        F.max("label").alias("other"),
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"),
    )
    members = members.join(bands.where("one != other").select("tile", "band", "blocks"), ["tile", "band"])
    own = F.pmod(F.xxhash64("class", "tile"), F.col("blocks"))
    met = members.withColumn("own", own).withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = F.when(F.col("own") == F.col("met"), 2).when(F.col("own") < F.col("met"), 0).otherwise(1)
    columns = ["tile", "band", "class", "label", "home"]
    ends = [F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high")]
    return saved(met.select(*columns, *ends, side.alias("side")))


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of `PERCENT` per cent or more.

    Takes doc_id and text, ignores other columns. Returns one row per input row: doc_id,
    n_shingles and component_id, the smallest doc_id reachable over links.

    Null and empty texts, and texts of white space, have no shingles and stay alone; so do
    their rows without doc_id, whose component is null. Rows with a text but no doc_id take
    part and get their group's component. Repeated rows are copies like any other.
    """
    docs = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("text_key")
    )
    sketches = saved(docs.mapInArrow(_sketch, SKETCH))
    keys = sketches.select("class", F.explode("tiles").alias("tile"))
    shared = keys.groupBy("tile").agg(F.min("class").alias("least"), F.max("class").alias("most"))
    tiles = saved(keys.join(shared.where("least != most").select("tile", "least"), "tile").distinct())
    one_text = F.min(F.struct(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "text_key"))
    wanted = sketches.join(tiles.select("class").distinct(), "class").groupBy("class").agg(one_text.alias("one"))
    texts = docs.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "text_key", "text")
    texts = texts.join(wanted.select("class", "one.*"), ["doc_id", "text_key"])
    texts = saved(texts.dropDuplicates(["class"]).select("class", "text"))

    first = tiles.groupBy(F.col("class").alias("a")).agg(F.min("least").alias("b")).where("a != b")
    links = _exact_links(first, texts)
    split = _labelled(tiles.select("tile", "class"), links)
    anyone = F.min_by(F.struct("class", "label"), F.xxhash64("class", "tile"))
    one = split.groupBy("tile").agg(anyone.alias("one"))
    second = (
        split.join(one, "tile")
        .where("label != one.label")
        .select(F.least("class", "one.class").alias("a"), F.greatest("class", "one.class").alias("b"))
    )
    links = links.union(_exact_links(second, texts))
    split = _labelled(split.select("tile", "class"), links)
    third = _blocks(split, sketches.select("class", "n_shingles").distinct())
    wanted = texts.join(third.select("class").distinct(), "class")
    codes = saved(wanted.mapInArrow(_codes, "class bigint, codes array<bigint>"))
    buckets = 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    third = third.join(codes, "class").withColumn(
        "bucket", F.pmod(F.xxhash64("tile", "band", "low", "high"), F.lit(buckets))
    )
    links = links.union(saved(third.groupBy("bucket").applyInArrow(_tile_links, "a bigint, b bigint").distinct()))

    labels = connected_components(links).withColumnRenamed("id", "class")
    lowest = sketches.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("low"))
    named = lowest.join(labels, "class", "left").withColumn("label", F.coalesce("label", "class"))
    component = named.groupBy("label").agg(F.min("low").alias("component_id"))
    by_class = named.join(component, "label").select("class", "component_id")
    return (
        sketches.join(by_class, "class", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def linked_documents(spark, tables_dir: str) -> DataFrame:
    """Per document: the size of its shingle set and the smallest document it links to."""
    return near_duplicate_components(spark.read.parquet(f"{tables_dir}/documents.parquet"))
