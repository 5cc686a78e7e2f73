"""Run-to-failure text files: find the training files and parse their lines.

Lines are whitespace-separated records of unit number, cycle, three operating settings
and 21 sensors. Parsing is all native column expressions (token extraction, regular
expression checks, ``try_cast``), so it stays inside whole-stage code generation. Lines
that cannot be parsed are kept apart with a reason instead of being dropped silently.

The input is a DataFrame of raw lines (line_id, source_file, line_no, line); use
:func:`read_text_lines` to build one from a folder of text files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearwatch import config

VALUE_COLUMNS = list(config.SETTING_COLUMNS) + list(config.SENSOR_COLUMNS)
N_FIELDS = len(config.TELEMETRY_COLUMNS)
FIELDS_SCHEMA = "unit_id BIGINT, cycle BIGINT, " + ", ".join(f"{c} DOUBLE" for c in VALUE_COLUMNS)

# A training file: the name after the last '/' starts with 'train' in any case and ends
# with '.txt'.
TRAINING_FILE_PATTERN = r"(?i:train)[^/]*\.txt\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NAN_PATTERN = r"^(?i)nan\z"
# A whole line that parses: two whole numbers that fit 64 bits, then up to 24 decimals or NaN. One
# match settles nearly every line; only the others are checked token by token.
GOOD_LINE_PATTERN = (
    r"^\ufeff?+[ \t]*+[+-]?+[0-9]{1,18}+[ \t]++[+-]?+[0-9]{1,18}+"
    r"(?:[ \t]++(?:[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|(?i:nan))){0,%d}+[ \t]*+\z"
    % len(VALUE_COLUMNS))


class NoTrainingFilesError(RuntimeError):
    pass


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_training_file(path: Column, pattern: str = TRAINING_FILE_PATTERN) -> Column:
    return path.rlike(r"(?:^|/)(?=[^/]*\z)" + pattern)


def tokens_of(line: Column) -> Column:
    """Tokens of a line: one leading byte-order mark dropped, split on runs of spaces and
    tabs."""
    return F.regexp_extract_all(F.regexp_replace(line, "^\ufeff", ""), F.lit(r"[^ \t]+"), 0)


def _single_spaced(line: Column) -> Column:
    """The line's tokens with one space between them."""
    text = F.trim(line)
    uneven = text.contains("  ") | text.contains("\t") | text.startswith("\ufeff")
    plain = F.regexp_replace(F.regexp_replace(text, "^\ufeff", ""), r"[ \t]+", " ")
    return F.when(uneven, F.trim(plain)).otherwise(text)


def _reason(tok: Column) -> Column:
    n = F.size(tok)
    key_ok = ((n >= 2) & F.get(tok, 0).rlike(INTEGER_PATTERN) & F.get(tok, 1).rlike(INTEGER_PATTERN)
              & F.get(tok, 0).try_cast("bigint").isNotNull()
              & F.get(tok, 1).try_cast("bigint").isNotNull())
    bad_number = F.exists(F.slice(tok, 3, N_FIELDS),
                          lambda x: ~(x.rlike(DECIMAL_PATTERN) | x.rlike(NAN_PATTERN)))
    return (F.when(~key_ok, F.lit("BAD_KEY"))
             .when(n > F.lit(N_FIELDS), F.lit("TOO_MANY_FIELDS"))
             .when(bad_number, F.lit("BAD_NUMBER")))


def tokenized_training_lines(lines: DataFrame, pattern: str = TRAINING_FILE_PATTERN) -> DataFrame:
    """Training-file lines that hold at least one token, with their tokens and the reject
    reason (NULL when the line parses)."""
    tok = tokens_of(F.col("line"))
    return (lines.filter(is_training_file(F.col("source_file"), pattern))
                 .withColumn("_tok", tok)
                 .filter(F.size("_tok") > 0)
                 .withColumn("reason", _reason(F.col("_tok"))))


def parse_training_lines(lines: DataFrame, pattern: str = TRAINING_FILE_PATTERN) -> DataFrame:
    """Accepted lines as typed rows: line_id, source_file, unit_id, cycle, settings and
    sensors (NaN and missing trailing fields as NULL)."""
    checked = F.exists(F.array(tokens_of(F.col("line"))), lambda t: (F.size(t) > 0) & _reason(t).isNull())
    rows = lines.filter(is_training_file(F.col("source_file"), pattern)
                        & (F.col("line").rlike(GOOD_LINE_PATTERN) | checked))
    # One cast per token makes code too long for the JVM to compile; the CSV reader takes the whole line.
    fields = F.from_csv(_single_spaced(F.col("line")), FIELDS_SCHEMA, {"sep": " "})
    return rows.select("line_id", "source_file", fields.alias("_fields")).select(
        "line_id", "source_file", "_fields.unit_id", "_fields.cycle",
        *[F.nanvl(f"_fields.{c}", F.lit(None).cast("double")).alias(c) for c in VALUE_COLUMNS])


def training_line_rejects(lines: DataFrame, pattern: str = TRAINING_FILE_PATTERN) -> DataFrame:
    """Training-file lines with a token that cannot be parsed, unchanged, with the reason."""
    lines = lines.filter(~F.coalesce(F.col("line").rlike(GOOD_LINE_PATTERN), F.lit(False)))
    return (tokenized_training_lines(lines, pattern).filter(F.col("reason").isNotNull())
            .select("line_id", "source_file", "line_no", "line", "reason"))


def require_training_files(lines: DataFrame, pattern: str = TRAINING_FILE_PATTERN) -> None:
    """Fail when no line comes from a training file (a one-row probe, not a count)."""
    if not lines.filter(is_training_file(F.col("source_file"), pattern)).limit(1).collect():
        raise NoTrainingFilesError("no training file matches the pattern " + pattern)


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of every text file below ``root`` (subfolders included), numbered per
    file; ``source_file`` is the path relative to ``root``.

    Large files are read in blocks by many tasks. Lines are numbered inside their block, and
    one row per block, with its number of lines, tells how many lines stand before it. Lines end
    in a newline, or a carriage return and a newline.
    """
    base = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.regexp_replace("_metadata.file_path", "^file:", ""), "^" + _regex_escape(
        base[len("file:"):] if base.startswith("file:") else base), "")
    lines = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
             .select(rel.alias("source_file"), F.col("_metadata.file_block_start").alias("_block"),
                     F.regexp_replace("value", r"\r\z", "").alias("line"),
                     # One task reads a block from its start to its end.
                     F.monotonically_increasing_id().alias("_order")))
    block = Window.partitionBy("source_file", "_block")
    lines = lines.withColumn("_place", F.row_number().over(block.orderBy("_order")))
    before = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("source_file", "_block").agg(F.max("_place").alias("_lines"))
    blocks = blocks.select("source_file", "_block", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"))
    numbered = lines.join(blocks, ["source_file", "_block"]).withColumn("line_no", F.col("_before") + F.col("_place"))
    return numbered.select(F.xxhash64("source_file", "line_no").alias("line_id"), "source_file", "line_no", "line")


def _regex_escape(s: str) -> str:
    import re

    return re.escape(s)
