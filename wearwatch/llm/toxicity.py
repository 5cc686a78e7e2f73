"""Toxicity scores from a small recurrent network over words and their characters.

Each word gives the network three numbers: how much more often toxic texts hold the word, its
first characters, and the most telling of its character runs. A gated recurrent network reads
a window of words in both directions, attention weighs the positions, and a linear layer
scores the window. Windows overlap by half and cover the whole text; the highest window score
is the text's.

The network is trained here, in numpy, on a bounded sample of labelled texts. While it trains,
each text's inputs come from tables that were filled without that part of the sample, so that
words known from one text only do not mislead it. A text's label says nothing about where in the text the
cause lies; training therefore alternates between finding each text's highest window and
fitting the network to these windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.llm import words as w
from wearwatch.llm.label_sample import sample_texts
from wearwatch.llm.language_id import fold

TOXIC_ROWS = 600
CLEAN_ROWS = 1000
PARTS = 5
WINDOW = 32
STRIDE = 16
HIDDEN = 8
INPUTS = 4
TABLE_BITS = 18
GRAM = 6
PREFIX = 5
DOUBT = 4.0
ROUNDS = 3
EPOCHS = 12
BATCH = 256
CHUNK = 512
THRESHOLD = 0.3


@dataclass
class ToxicityModel:
    """Log-odds tables for words, prefixes and character runs; network weights; calibration."""

    tables: np.ndarray
    net: dict[str, np.ndarray]
    scale: tuple[float, float]


def _slots(words: w.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Table slots of words and prefixes, and of each character run with the run's word."""
    shift = np.uint64(64 - TABLE_BITS)
    size = words.end - words.start
    prefix = w.span_hashes(words.data, words.start, np.minimum(words.start + PREFIX, words.end))
    code = np.zeros(max(len(words.data) - GRAM + 1, 0), dtype=np.uint32)
    for step in range(GRAM):
        code = code * np.uint32(0x01000193) + words.data[step : step + len(code)]
    code = code * np.uint32(2654435761)
    long = np.flatnonzero(size >= GRAM)
    runs = size[long] - GRAM + 1
    word = np.repeat(long, runs)
    at = np.repeat(words.start[long], runs) + np.arange(len(word)) - np.repeat(np.cumsum(runs) - runs, runs)
    return words.hash >> shift, prefix >> shift, code[at] >> np.uint32(32 - TABLE_BITS), word


def _inputs(tables: np.ndarray, words: w.Words, choice: np.ndarray | None = None) -> np.ndarray:
    """Network inputs of each word; `choice` names the set of tables for each text."""
    word, prefix, run, owner = _slots(words)
    use = np.zeros(len(word), dtype=np.int64) if choice is None else choice[words.doc]
    x = np.ones((len(word), INPUTS), dtype=np.float32)
    x[:, 0], x[:, 1], x[:, 2] = tables[use, 0, word], tables[use, 1, prefix], 0
    if len(owner):
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        odds = tables[0, 2][run] if choice is None else tables[use[owner], 2, run]
        x[owner[starts], 2] = np.maximum.reduceat(odds, starts)
    return x


def _windows(words: w.Words, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs (window, word, input) and mask of all windows, and the text of each.

    A text without words has one window with a single blank word.
    """
    counts = words.counts
    n = np.maximum(1, -(-(counts - STRIDE) // STRIDE))
    doc = np.repeat(np.arange(len(counts)), n)
    step = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    at = (words.first[doc] + step * STRIDE)[:, None] + np.arange(WINDOW)
    mask = at < words.first[doc + 1][:, None]
    padded = np.concatenate([x, np.zeros((1, INPUTS), np.float32)])
    rows = padded[np.where(mask, at, len(x))]
    mask[:, 0] = True
    return rows, mask, doc


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(net: dict, side: str, x: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states (word, window, unit) of one direction; x is (word, window, input)."""
    u, uc = net[side + "u"], net[side + "c"]
    drive = x @ net[side + "w"]
    h = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
    states = np.empty((*x.shape[:2], HIDDEN), dtype=np.float32)
    for t in range(len(x)) if side == "f" else reversed(range(len(x))):
        gates = _sigmoid(drive[t, :, : 2 * HIDDEN] + h @ u)
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        c = np.tanh(drive[t, :, 2 * HIDDEN :] + (r * h) @ uc)
        if trace is not None:
            trace.append((t, h, z, r, c))
        h = h + z * (c - h)
        states[t] = h
    return states


def _score(net: dict, rows: np.ndarray, mask: np.ndarray, trace: dict | None = None) -> np.ndarray:
    """The logit of each window."""
    x = np.ascontiguousarray(rows.transpose(1, 0, 2))
    steps = {"f": None, "b": None} if trace is None else {"f": [], "b": []}
    states = np.concatenate([_read(net, side, x, steps[side]) for side in "fb"], axis=2)
    look = np.tanh(states @ net["a"])
    weight = np.where(mask.T, look @ net["v"], -1e9)
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = (weight[:, :, None] * states).sum(axis=0)
    if trace is not None:
        trace.update(x=x, steps=steps, states=states, look=look, weight=weight, pooled=pooled)
    return pooled @ net["o"] + net["bias"]


def _gradients(net: dict, trace: dict, error: np.ndarray) -> dict[str, np.ndarray]:
    """Derivatives of the summed loss by backpropagation through time."""
    grad = {"o": trace["pooled"].T @ error, "bias": error.sum(keepdims=True)}
    states, weight, look = trace["states"], trace["weight"], trace["look"]
    d_pooled = error[:, None] * net["o"]
    d_weight = (states * d_pooled).sum(axis=2)
    d_weight = weight * (d_weight - (weight * d_weight).sum(axis=0))
    grad["v"] = (look * d_weight[:, :, None]).sum(axis=(0, 1))
    d_look = d_weight[:, :, None] * net["v"] * (1 - look**2)
    grad["a"] = np.einsum("tbi,tbj->ij", states, d_look)
    d_states = weight[:, :, None] * d_pooled + d_look @ net["a"].T
    for part, side in enumerate("fb"):
        u, uc = net[side + "u"], net[side + "c"]
        own = d_states[:, :, part * HIDDEN : (part + 1) * HIDDEN]
        d_h = np.zeros_like(own[0])
        grad[side + "u"], grad[side + "c"] = np.zeros_like(u), np.zeros_like(uc)
        grad[side + "w"] = np.zeros_like(net[side + "w"])
        for t, h, z, r, c in reversed(trace["steps"][side]):
            d_h = d_h + own[t]
            d_c = d_h * z * (1 - c**2)
            d_rh = d_c @ uc.T
            d_gates = np.concatenate([d_h * (c - h) * z * (1 - z), d_rh * h * r * (1 - r)], axis=1)
            grad[side + "u"] += h.T @ d_gates
            grad[side + "c"] += (r * h).T @ d_c
            grad[side + "w"] += trace["x"][t].T @ np.concatenate([d_gates, d_c], axis=1)
            d_h = d_h * (1 - z) + d_rh * r + d_gates @ u.T
    return grad


def _new_net(rng: np.random.Generator) -> dict[str, np.ndarray]:
    shapes = {"a": (2 * HIDDEN, HIDDEN), "v": (HIDDEN,), "o": (2 * HIDDEN,)}
    for side in "fb":
        shapes |= {side + "w": (INPUTS, 3 * HIDDEN), side + "u": (HIDDEN, 2 * HIDDEN), side + "c": (HIDDEN, HIDDEN)}
    net = {k: rng.normal(0, 0.3, shape).astype(np.float32) for k, shape in shapes.items()}
    return net | {"bias": np.zeros(1, np.float32)}


def _fit_tables(words: w.Words, toxic: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Log-odds that a text with a word, prefix or character run is toxic, less the overall log-odds.

    Returns `PARTS` sets of tables, each filled without one part of the texts, and a last one
    filled with all.
    """
    word, prefix, run, owner = _slots(words)
    tables = np.zeros((PARTS + 1, 3, 1 << TABLE_BITS), dtype=np.float32)
    for kind, (slot, doc) in enumerate(((word, words.doc), (prefix, words.doc), (run, words.doc[owner]))):
        both = np.unique(doc * (1 << TABLE_BITS) + slot.astype(np.int64))
        slot, doc = both & ((1 << TABLE_BITS) - 1), both >> TABLE_BITS
        for out in range(PARTS + 1):
            use = part != out
            base = (toxic[use].sum() + 1) / (use.sum() + 2)
            seen = np.bincount(slot[use[doc]], minlength=1 << TABLE_BITS)
            bad = np.bincount(slot[use[doc] & toxic[doc]], minlength=1 << TABLE_BITS)
            rate = (bad + DOUBT * base) / (seen + DOUBT)
            tables[out, kind] = np.log(rate / (1 - rate)) - np.log(base / (1 - base))
    return tables


def _best(logit: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Index of each text's highest window."""
    order = np.lexsort((logit, doc))
    return order[np.flatnonzero(np.r_[doc[order][1:] != doc[order][:-1], True])]


def _all_logits(net: dict, rows: np.ndarray, mask: np.ndarray) -> np.ndarray:
    parts = [_score(net, rows[i : i + CHUNK], mask[i : i + CHUNK]) for i in range(0, len(rows), CHUNK)]
    return np.concatenate(parts) if parts else np.empty(0, np.float32)


def _train(rows: np.ndarray, mask: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    net = _new_net(rng)
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    count = 0
    logit = rows[:, :, :3].max(axis=1).sum(axis=1)
    for _ in range(ROUNDS):
        top = _best(logit, doc)
        for _ in range(EPOCHS):
            order = rng.permutation(len(top))
            for i in range(0, len(order), BATCH):
                part = top[order[i : i + BATCH]]
                trace: dict = {}
                guess = _score(net, rows[part], mask[part], trace)
                error = ((_sigmoid(guess) - toxic[doc[part]]) / len(part)).astype(np.float32)
                count += 1
                for k, g in _gradients(net, trace, error).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    pace = mean[k] / (1 - 0.9**count) / (np.sqrt(square[k] / (1 - 0.99**count)) + 1e-6)
                    net[k] = (net[k] - 0.02 * pace).astype(np.float32)
        logit = _all_logits(net, rows, mask)
    return net


def _calibrate(logit: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn the highest window's logit into a probability."""
    slope, offset = 1.0, 0.0
    for _ in range(500):
        error = _sigmoid(slope * logit + offset) - toxic
        slope -= 0.2 * float((error * logit).mean())
        offset -= 0.5 * float(error.mean())
    return slope, offset


def fit_toxicity_model(
    texts: DataFrame, labels: DataFrame | None = None, toxic_rows: int = TOXIC_ROWS, clean_rows: int = CLEAN_ROWS
) -> ToxicityModel:
    """Fit on at most `toxic_rows` and `clean_rows` different texts, chosen by a hash.

    Takes rows of (text, toxic), or rows of (doc_id, text) with `labels` of (doc_id, toxic).
    """
    sample = []
    for value, most in ((1, toxic_rows), (0, clean_rows)):
        rated = texts.where(f"toxic = {value}") if labels is None else texts
        wanted = None if labels is None else labels.where(f"toxic = {value}")
        sample.append(sample_texts(rated, "toxic", most, 23, wanted))
    rows = sample[0].union(sample[1]).toArrow().combine_chunks()
    toxic = rows.column("toxic").to_numpy().astype(bool)
    text = rows.column("text").combine_chunks() if len(rows) else pa.array([], pa.string())
    words = w.find_words(text, lower=True)
    part = np.arange(len(toxic)) % PARTS
    tables = _fit_tables(words, toxic, part)
    rows, mask, doc = _windows(words, _inputs(tables, words, part))
    tables = tables[PARTS:]
    label = toxic.astype(np.float32)
    if not 0 < label.sum() < len(label):
        return ToxicityModel(tables, _new_net(np.random.default_rng(1)), (0.0, -3.0))
    net = _train(rows, mask, doc, label)
    logit = _all_logits(net, rows, mask)
    return ToxicityModel(tables, net, _calibrate(logit[_best(logit, doc)], label))


def _judge(model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches):
            words = w.find_words(batch.column("text"), lower=True)
            rows, mask, doc = _windows(words, _inputs(model.tables, words))
            logit = _all_logits(model.net, rows, mask)
            slope, offset = model.scale
            score = _sigmoid(slope * logit[_best(logit, doc)].astype(float) + offset)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], names=[*batch.schema.names, "score"])

    return run


def score_toxicity(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that a text is toxic, to rows with a text column.

    Null and empty texts score like a window of one unknown word. A `score` column in the
    input is replaced; all others stay.
    """
    rest = texts.drop("score")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return rest.mapInArrow(_judge(model), f"{columns}, score double")


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity_model(docs.where(~held_out).select("doc_id", "text"), labels)
    scored = score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.drop("text").withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
