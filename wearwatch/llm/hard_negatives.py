"""Hard negatives for training retrieval models: wrong answers that score almost like right ones.

For each anchor vector the best-scoring rows of its own label are its positives. Its hard
negatives are the best rows of other labels whose score lies in a band below a positive's.

All rows are searched, in blocks: anchors are dealt into blocks and rows into slices, both by
a hash of their id, and each task compares one block with one slice. Inside a task each vector
is cut into segments that keep only their mean and deviation. For two segments of length n the
inner product lies within n * (mean * mean -/+ deviation * deviation), so the sums over the
segments bound a pair's score. Pairs outside the wanted range go at the coarsest cut that shows
it; the rest are refined with shorter segments, and what is left is scored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearwatch.llm.saved import saved

SCALE = 256
#: Scaled components are held within this, so that 100 times a score fits 64 bits.
MOST = 2**24
#: Segments per vector, coarse to fine.
SEGMENTS = (1, 4, 16)
SLICE, BLOCK = 8192, 1024
TILE, CHUNK = 16, 2048


@dataclass
class Vectors:
    """Integer vectors with their segment means and deviations for every cut."""

    id: np.ndarray
    label: np.ndarray
    value: np.ndarray
    mean: list[np.ndarray]
    deviation: list[np.ndarray]

    def __getitem__(self, rows) -> Vectors:
        pick = [[x[rows] for x in cuts] for cuts in (self.mean, self.deviation)]
        return Vectors(self.id[rows], self.label[rows], self.value[rows], *pick)


def _vectors(rows: pa.Table, width: int) -> Vectors:
    """Read (vec_id, label, embedding); shorter vectors are filled up with zeros to `width`."""
    column = rows.column("embedding").combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    value = np.zeros((len(column), width))
    value[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    value = np.clip(np.floor(value * SCALE), -MOST, MOST)
    cut = [value.reshape(len(value), parts, width // parts) for parts in SEGMENTS]
    ids, labels = (rows.column(x).to_numpy() for x in ("vec_id", "label"))
    return Vectors(ids, labels, value, [x.mean(axis=2) for x in cut], [x.std(axis=2) for x in cut])


def _width(*tables: pa.Table) -> int:
    longest = max(int(np.diff(t.column("embedding").combine_chunks().offsets.to_numpy()).max(initial=1)) for t in tables)
    return -(-longest // SEGMENTS[-1]) * SEGMENTS[-1]


def _scores(a: Vectors, b: Vectors, wanted: np.ndarray, least: np.ndarray, most: np.ndarray):
    """Pairs (i, j) wanted with a score between least[i] and most[i], and their scores."""
    rows = np.flatnonzero(wanted.any(axis=0))
    wanted, width = wanted[:, rows], a.value.shape[1]
    sizes = np.sqrt((a.value**2).sum(axis=1, keepdims=True) * (b.value**2).sum(axis=1).max(initial=0))
    rounding = 1e-9 * sizes + 1e-6
    for cut, parts in enumerate(SEGMENTS):
        length = width // parts
        middle = length * (a.mean[cut] @ b.mean[cut][rows].T)
        spread = length * (a.deviation[cut] @ b.deviation[cut][rows].T) + rounding
        wanted &= (middle + spread >= least[:, None]) & (middle - spread <= most[:, None])
        left = wanted.any(axis=0)
        rows, wanted = rows[left], wanted[:, left]
    x, y = a.value, b.value[rows]
    if sizes.max(initial=0) * 2 >= 2**53:  # past this, only integers are exact
        x, y = x.astype(np.int64), y.astype(np.int64)
    score = (x @ y.T).astype(np.int64)
    i, j = np.nonzero(wanted & (score >= least[:, None]) & (score <= most[:, None]))
    return i, rows[j], score[i, j]


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Positions of each group's first `n` entries: highest score, then smallest id."""
    order = np.lexsort((ids, -score, group))
    group = group[order]
    place = np.arange(len(group)) - np.searchsorted(group, group)
    return order[place < n]


def _best_of_label(n: int):
    """For a block of anchors: the first `n` other rows of the same label in one slice of rows."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        width = _width(anchors, rows)
        a, b = (_vectors(x, width) for x in (anchors, rows))
        a, b = a[np.argsort(a.label, kind="stable")], b[np.argsort(b.label, kind="stable")]
        found = [np.empty((3, 0), np.int64)]
        for at in range(0, len(a.id), TILE):
            tile = a[at : at + TILE]
            low, high = np.searchsorted(b.label, tile.label[0]), np.searchsorted(b.label, tile.label[-1], "right")
            best = np.empty((3, 0), np.int64)
            least = np.full(len(tile.id), -np.inf)
            for start in range(low, high, CHUNK):
                chunk = b[start : min(start + CHUNK, high)]
                wanted = (tile.label[:, None] == chunk.label) & (tile.id[:, None] != chunk.id)
                i, j, score = _scores(tile, chunk, wanted, least, np.full(len(tile.id), np.inf))
                best = np.concatenate([best, [i, chunk.id[j], score]], axis=1)
                best = best[:, _first(best[0], best[2], best[1], n)]
                full = np.flatnonzero(np.bincount(best[0], minlength=len(tile.id)) == n)
                least[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
            found.append(np.array([tile.id[best[0]], best[1], best[2]]))
        anchor, positive, score = np.concatenate(found, axis=1)
        return pa.table({"anchor_id": anchor, "positive_id": positive, "positive_score": score})

    return run


def _best_in_band(n: int, low: int, high: int):
    """For a block of anchors with positives: each positive's first `n` rows of other labels in one slice."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        width = _width(anchors, rows)
        a, b = (_vectors(x, width) for x in (anchors, rows))
        places = np.diff(anchors.column("positives").combine_chunks().offsets.to_numpy())
        flat = anchors.column("positives").combine_chunks().flatten()
        known = np.arange(places.max(initial=0)) < places[:, None]
        target, score = (np.zeros(known.shape, np.int64) for _ in range(2))
        target[known], score[known] = (flat.field(x).to_numpy() for x in ("positive_id", "positive_score"))
        found = [np.empty((5, 0), np.int64)]
        for at in range(0, len(a.id), TILE):
            tile, to = a[at : at + TILE], slice(at, at + TILE)
            least = np.where(known[to], low * score[to] / 100, np.inf).min(axis=1, initial=np.inf) - 1
            most = np.where(known[to], high * score[to] / 100, -np.inf).max(axis=1, initial=-np.inf) + 1
            i, j, reached = _scores(tile, b, tile.label[:, None] != b.label, least, most)
            for place in range(known.shape[1]):
                wanted = score[to][i, place]
                fits = known[to][i, place] & (low * wanted <= 100 * reached) & (100 * reached <= high * wanted)
                x, y, z = i[fits], j[fits], reached[fits]
                keep = _first(x, z, b.id[y], n)
                x, y, z = x[keep], y[keep], z[keep]
                found.append(np.array([tile.id[x], target[to][x, place], score[to][x, place], b.id[y], z]))
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.table(dict(zip(names, np.concatenate(found, axis=1))))

    return run


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100
) -> DataFrame:
    """Hard negatives of all rows of (vec_id, embedding, label) for which `anchor` is true.

    A score is the inner product of two vectors whose components x became floor(256 * x);
    higher scores come first, ties by smaller vec_id. An anchor's positives are its first
    `positives` other rows of the same label. For each of them, the first `negatives` rows of
    other labels are returned whose score is `low` to `high` per cent of the positive's:
    anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part.
    An id in several rows counts once, with its smallest label and vector. Shorter vectors are
    filled up with zeros. Components beyond +-65536 count as that. Anchors without a positive,
    or whose positives have no row in their band, have no result. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    fields = F.col("label").cast("bigint").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")
    one = F.min(F.struct(*fields, F.coalesce(anchor, F.lit(False)).alias("asks")))
    known = vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    known = known.where("vec_id is not null").groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    rows = saved(known.agg(one.alias("one")).select("vec_id", "one.*"))
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("asks")).first()
    slices, blocks = 1 + n_rows // SLICE, 1 + n_anchors // BLOCK
    tasks = min(slices * blocks, max(slices, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))))

    def dealt(frame: DataFrame, own: str, n: int, other: str, m: int):
        spread = frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
        spread = spread.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
        # Both sides come from one table; new names keep Spark from taking their columns for each other.
        return spread.toDF(*spread.columns).repartition(tasks, "slice", "block").groupBy("slice", "block")

    data = rows.select("vec_id", "label", "embedding")
    asking = rows.where("asks").drop("asks")
    found = dealt(asking, "block", blocks, "slice", slices).cogroup(dealt(data, "slice", slices, "block", blocks))
    found = found.applyInArrow(_best_of_label(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    answers = F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    asking = asking.join(found.groupBy(F.col("anchor_id").alias("vec_id")).agg(answers), "vec_id")

    pairs = dealt(asking, "block", blocks, "slice", slices).cogroup(dealt(data, "slice", slices, "block", blocks))
    columns = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    pairs = pairs.applyInArrow(_best_in_band(negatives, low, high), columns)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    pairs = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return pairs.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
