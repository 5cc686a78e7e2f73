"""The corpus pipeline: from raw documents to the rows of one training mix.

Each stage takes the documents that its predecessor kept and returns documents with the same
columns; the last one adds the epoch in which a document is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.llm.decontamination import drop_contaminated
from wearwatch.llm.language_id import UNKNOWN, fit_language_model, predict_language
from wearwatch.llm.ngram_join import near_duplicate_components
from wearwatch.llm.saved import last_table_kept, saved
from wearwatch.llm.secret_scan import find_secrets, redact
from wearwatch.llm.source_mixing import mix_sources, with_domain


def _packed(docs: DataFrame) -> DataFrame:
    """The texts, with each whole document in a struct that no operator's new columns can touch."""
    return docs.select(F.struct(*docs.columns).alias("document"), "text")


def _unpacked(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of `docs` again, some of them replaced."""
    return rows.select(*(changed.get(x, F.col(f"document.`{x}`")).alias(x) for x in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter or with a language that stays in doubt.

    The predicted language takes the place of the stored one.
    """
    judged = predict_language(_packed(docs), fit_language_model(docs))
    kept = judged.where((F.col("lang_pred") != UNKNOWN) & ~F.col("ambiguous"))
    return _unpacked(kept, docs, lang=F.col("lang_pred"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Documents without an id stay; rows repeated under one id stay or go together.
    """
    groups = near_duplicate_components(docs)
    later = groups.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    clean = redact(find_secrets(_packed(docs)))
    return _unpacked(clean, docs, text=F.col("text"), n_chars=F.length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose documents by domain, language and source under the token budget."""
    return mix_sources(with_domain(docs))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again.

    The last result stays in the shared work folder; all tables written on the way are deleted.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    with last_table_kept(spark):
        for _, stage in STAGES:
            docs = saved(stage(spark, docs, tables_dir))
    return docs
