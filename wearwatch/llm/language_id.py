"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One binary classifier per bit, a logistic regression
over hashed byte n-grams, predicts that bit for a text; decoding picks the codeword with the
smallest loss, where bits that were predicted better in training weigh more. A text whose two
best codewords lie close together is flagged as ambiguous.

The classifiers are fitted on at most `SAMPLE_ROWS` different labelled texts, chosen by a
hash; the languages take turns, so rare ones are learned too. All n-grams of a whole text count,
in training and in prediction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearwatch.llm import words as w
from wearwatch.llm.label_sample import sample_texts

UNKNOWN = "und"
SAMPLE_ROWS = 2000
FEATURES = 2048
STEPS = 150
MIN_SCORE = 0.6
ROWS = 256

_ASCII_LETTER = np.isin(np.arange(256), np.r_[0x41:0x5B, 0x61:0x7B])


@dataclass
class LanguageModel:
    """languages with a row of `codes` (+1 or -1) each; bit classifiers and their weights."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray


def codewords(n_languages: int, seed: int = 3) -> np.ndarray:
    """Codewords of +1 and -1 that differ in many bits.

    Up to five languages get every way to part them in two; more get the best of 200 random
    codes of 10 * log2(n) bits.
    """
    if n_languages <= 5:
        splits = np.arange(1, max(2, 1 << n_languages >> 1))
        return np.where(splits >> np.arange(n_languages)[:, None] & 1, 1, -1)
    rng = np.random.default_rng(seed)
    size = int(np.ceil(10 * np.log2(n_languages)))
    drawn = [rng.choice([-1, 1], (n_languages, size)) for _ in range(200)]
    return max(drawn, key=lambda code: -(code @ code.T - size * np.eye(n_languages)).max())


def features(column: pa.Array) -> np.ndarray:
    """Square roots of hashed counts of one to three bytes, scaled to length 1."""
    data, offsets = w.text_buffers(column)
    data = w._LOWER[data].astype(np.uint32)
    n = len(column)
    doc = np.repeat(np.arange(n) * FEATURES, np.diff(offsets))
    counts = np.zeros(n * FEATURES)
    code = np.zeros(len(data), dtype=np.uint32)
    for order in range(3):
        size = len(data) - order
        if size <= 0:
            break
        code = code[:size] * np.uint32(257) + data[order:] + np.uint32(1)
        inside = doc[:size] == doc[order:]
        slot = (code * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)
        counts += np.bincount((doc[:size] + slot)[inside], minlength=n * FEATURES)
    rows = np.sqrt(counts.reshape(n, FEATURES))
    return (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in w.slices(batches, rows=ROWS):
        rows = features(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.array([x.tobytes() for x in rows], pa.binary())], names=["lang", "x"]
        )


def fit_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on at most `sample_rows` rows of (text, lang); null texts and languages are left out."""
    sample = sample_texts(labelled, "lang", sample_rows, seed=9)
    rows = sample.mapInArrow(_sample_features, "lang string, x binary").toPandas().sort_values(["lang", "x"])
    languages = sorted(rows["lang"].unique())
    codes = codewords(len(languages)).astype(np.float32)
    if len(languages) < 2:
        return LanguageModel(languages, codes, np.zeros((FEATURES, codes.shape[1]), np.float32), np.zeros(codes.shape[1]), np.ones(codes.shape[1]))
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(len(rows), FEATURES)
    place = np.searchsorted(languages, rows["lang"].to_numpy(dtype=object))
    balance = (1 / np.bincount(place) / len(languages))[place][:, None].astype(np.float32)
    target = codes[place]
    weights, bias = np.zeros((FEATURES, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    speed, pace = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(STEPS):
        margin = target * (x @ weights + bias)
        pull = balance * target / (1 + np.exp(np.minimum(margin, 30)))
        speed = 0.9 * speed + (pull.T @ x).T - 1e-5 * weights
        pace = 0.9 * pace + pull.sum(axis=0)
        weights, bias = weights + 12 * speed, bias + 12 * pace
    trust = np.maximum((target * (x @ weights + bias) > 0).mean(axis=0) - 0.5, 0.01)
    return LanguageModel(languages, codes, weights.astype(np.float32), bias, trust / trust.sum())


def _has_letter(batch: pa.Array) -> np.ndarray:
    data, offsets = w.text_buffers(batch)
    total = np.r_[0, np.cumsum(_ASCII_LETTER[data])]
    found = total[offsets[1:]] > total[offsets[:-1]]
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(map(str.isalpha, batch[i].as_py() or ""))
    return found


def _predict(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.slices(batches, rows=ROWS):
            column = batch.column("text")
            bits = features(column) @ model.weights + model.bias
            loss = np.log1p(np.exp(-np.clip(bits[:, None, :] * model.codes[None], -30, 30)))
            fit = np.exp(-len(model.trust) * (loss * model.trust).sum(axis=2))
            fit /= np.maximum(fit.sum(axis=1, keepdims=True), 1e-30)
            known = _has_letter(column) & (len(model.languages) > 0)
            best = np.where(known, fit.argmax(axis=1) if fit.shape[1] else 0, len(model.languages))
            score = np.where(known, fit.max(axis=1, initial=0), 0.0)
            added = [pa.array(names[best], pa.string()), pa.array(score), pa.array(known & (score < MIN_SCORE))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *added], names=[*batch.schema.names, "lang_pred", "score", "ambiguous"]
            )

    return run


def predict_language(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score (0 to 1) and ambiguous to rows with a text column.

    Null and empty texts, texts without a letter, and all texts under a model without
    languages get `UNKNOWN` with score 0. Ties go to the language first in the alphabet.
    Columns of these names in the input are replaced.
    """
    rest = texts.drop("lang_pred", "score", "ambiguous")
    schema = StructType([*rest.schema])
    for name, kind in (("lang_pred", "string"), ("score", "double"), ("ambiguous", "boolean")):
        schema.add(name, kind)
    return rest.mapInArrow(_predict(model), schema)


def fold(key: Column, folds: int) -> Column:
    """A stable fold number from the CRC-32 of the key's text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def document_languages(spark, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return predict_language(rows, model).drop("text")
