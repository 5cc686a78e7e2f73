"""Structured Streaming jobs: score readings as they arrive and keep the live monitoring
tables up to date.

Two streaming queries read the same source:

* the **scoring** query scores every arriving reading (stateless, native expressions)
  and, in ``foreachBatch``, inserts the readings whose ``reading_id`` the scored table
  does not hold yet, then folds the batch into the per-unit diagnostics table;
* the **ordered** query scores readings and, in ``foreachBatch``, continues every unit's
  lives from a one-row-per-unit state table (:mod:`wearwatch.streaming.ordered_state`); it
  writes transitions, alarms, failures, accepted readings, the per-unit history and the
  late-reading counts.

Every sink is idempotent under a replayed micro-batch: append tables are written to a
``batch_id=<n>`` folder that a replay overwrites, keyed tables insert only absent keys,
and per-unit tables are written as version ``v=<n>`` built from the newest version
below ``n``. With the checkpoint, a stop and restart resumes without loss or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch import config
from wearwatch.operators import monitoring as MO
from wearwatch.operators import scoring as S
from wearwatch.sources.events import flat_event_json
from wearwatch.sources.payloads import validate_bodies
from wearwatch.sources.readings import normalise_readings, same_arrivals
from wearwatch.streaming.ordered_state import (ARRIVAL_COLUMNS, STATE_SCHEMA, after_state,
                                               continue_lives, mark_accepted, new_failures, next_state)

SCORED_COLUMNS = ["reading_id", "unit_id", "seq", "cycle", "ts", "degradation", "wear", "rul_raw",
                  "rul_cycles", "rul_minutes", "status", "severity", "confidence", "failed",
                  "model_active"]

# ---- table helpers ---------------------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, path: str) -> list[int]:
    """Committed versions (folders ``v=<n>`` holding ``_SUCCESS``) of a versioned table."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_version(spark: SparkSession, path: str, schema: str, below: int | None = None
                 ) -> DataFrame:
    """The newest committed version of a versioned table (below ``below`` if given)."""
    vs = [v for v in versions(spark, path) if below is None or v < below]
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/v={vs[-1]}")


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/v={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append-table write of one micro-batch; a replay overwrites the same folder."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_appended(spark: SparkSession, path: str, schema: str, below: int | None = None
                  ) -> DataFrame:
    """The rows of an append table (of micro-batches below ``below`` if given)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    cols = [c.split(" ")[0] for c in schema.split(", ")]
    stored = spark.read.parquet(path)
    if below is not None:
        stored = stored.filter(F.col("batch_id") < F.lit(below))
    return stored.select(*cols)


def insert_absent(spark: SparkSession, batch: DataFrame, path: str, key: str, arrived: str,
                  batch_id: int) -> DataFrame:
    """Keep the rows of micro-batch ``batch_id`` whose key no earlier micro-batch stored,
    write them to the batch's own folder of the table at ``path`` and return them.

    Matching only against earlier batches makes a replay of the same batch produce the
    same rows and overwrite its own folder, so nothing is lost or doubled after a
    restart. Readers see the table as the union of its batch folders. Only keys with an
    ``arrived`` time within the batch's are read.
    """
    batch = batch.dropDuplicates([key])
    fs, p = _fs(spark, path)
    if fs.exists(p):
        stored = spark.read.parquet(path).filter(F.col("batch_id") < F.lit(batch_id))
        stored = same_arrivals(stored, batch, arrived).select(key)
        # Only stored keys the batch mentions matter; the semi-join's small side (the
        # batch's keys) lets Spark filter the scan of the large stored table at run time.
        hits = stored.join(batch.select(key), key, "left_semi")
        batch = batch.join(hits, key, "left_anti")
    new = batch.sortWithinPartitions(arrived).persist()
    write_batch(new, path, batch_id)
    return new


# ---- scoring query ---------------------------------------------------------------------

DIAG_SCHEMA = ("unit_id BIGINT, seq BIGINT, cycle BIGINT, rul_cycles DOUBLE, status STRING, "
               "alert_count BIGINT, peak_degradation DOUBLE, n_readings BIGINT")


def scored_stream(raw: DataFrame, bundle=None) -> DataFrame:
    """Stateless scoring of arriving raw readings followed by the failure lock; with a
    loaded model bundle the model scores, otherwise the model-free estimate."""
    from wearwatch.operators.training import score

    scored = score(normalise_readings(raw), bundle)
    if "wear" not in scored.columns:
        scored = scored.withColumn("wear", F.lit(None).cast("double"))
    return S.failure_lock(scored).select(*SCORED_COLUMNS, "ingested_at")


def fold_diagnostics(old: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Per-unit running diagnostics: latest reading by seq, alert count, peak degradation
    and reading count, merged from the stored table and a batch of new readings."""
    partial = new_rows.groupBy("unit_id").agg(
        F.max("seq").alias("seq"),
        F.max_by(F.struct("cycle", "rul_cycles", "status"), "seq").alias("_l"),
        F.count_if(F.col("status").isin(*config.ALARM_STATUSES)).cast("bigint").alias("alert_count"),
        F.max("degradation").alias("peak_degradation"),
        F.count(F.lit(1)).cast("bigint").alias("n_readings"))
    partial = partial.select("unit_id", "seq", "_l.cycle", "_l.rul_cycles", "_l.status",
                             "alert_count", "peak_degradation", "n_readings")
    both = old.unionByName(partial)
    merged = both.groupBy("unit_id").agg(
        F.max("seq").alias("seq"),
        F.max_by(F.struct("cycle", "rul_cycles", "status"), "seq").alias("_l"),
        F.sum("alert_count").cast("bigint").alias("alert_count"),
        F.max("peak_degradation").alias("peak_degradation"),
        F.sum("n_readings").cast("bigint").alias("n_readings"))
    return merged.select("unit_id", "seq", "_l.cycle", "_l.rul_cycles", "_l.status",
                         "alert_count",
                         F.greatest(F.lit(0.0), F.col("peak_degradation")).alias("peak_degradation"),
                         "n_readings")


def scoring_batch(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = insert_absent(spark, batch, f"{out_dir}/scored", "reading_id", "ingested_at", batch_id)
        old = read_version(spark, f"{out_dir}/diagnostics", DIAG_SCHEMA, below=batch_id)
        write_version(fold_diagnostics(old, new), f"{out_dir}/diagnostics", batch_id)
        new.unpersist()
    return handle


# ---- ordered query ---------------------------------------------------------------------

LATE_SCHEMA = "unit_id BIGINT, n_repeated BIGINT, n_late BIGINT, last_dropped_seq BIGINT"
HISTORY_SCHEMA = ("unit_id BIGINT, seq BIGINT, cycle BIGINT, rul_cycles DOUBLE, status STRING, "
                  "degradation DOUBLE, total_cycles BIGINT, current_degradation DOUBLE")
TRANSITION_SCHEMA = ("unit_id BIGINT, life_no BIGINT, seq BIGINT, cycle BIGINT, ts TIMESTAMP, "
                     "from_status STRING, to_status STRING")
ALARM_SCHEMA = ("unit_id BIGINT, life_no BIGINT, seq BIGINT, cycle BIGINT, ts TIMESTAMP, "
                "edge STRING")
FAILURE_SCHEMA = "unit_id BIGINT, life_no BIGINT, seq BIGINT, cycle BIGINT, reason STRING"
ACCEPTED_SCHEMA = "unit_id BIGINT, reading_id BIGINT, seq BIGINT, ingested_at TIMESTAMP"


def ordered_stream(raw: DataFrame) -> DataFrame:
    scored = S.failure_lock(S.add_heuristic_scores(normalise_readings(raw)))
    return scored.select(*ARRIVAL_COLUMNS)


def ordered_batch(out_dir: str, history: int = config.HISTORY_LENGTH,
                  max_cycle: int | None = config.DESIGN_LIFE_CYCLES):
    """Continue every unit's lives with a micro-batch, by the operators of the batch jobs."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = read_version(spark, f"{out_dir}/state", STATE_SCHEMA, below=batch_id)
        arrivals = mark_accepted(after_state(batch, state)).persist()
        lived = continue_lives(arrivals.filter("accepted"), state).persist()
        new = lived.filter(~F.col("carried"))
        now = next_state(lived, max_cycle).persist()

        write_batch(MO.status_transitions(new), f"{out_dir}/transitions", batch_id)
        write_batch(MO.alarm_edges(new), f"{out_dir}/alarms", batch_id)
        write_batch(new_failures(lived, state, max_cycle), f"{out_dir}/failures", batch_id)
        accepted = new.select("unit_id", "reading_id", "seq", "ingested_at")
        write_batch(accepted.sortWithinPartitions("ingested_at"), f"{out_dir}/accepted", batch_id)
        write_version(now, f"{out_dir}/state", batch_id)

        current = now.select("unit_id", "life_no")
        old = read_version(spark, f"{out_dir}/history", f"{HISTORY_SCHEMA}, life_no BIGINT", below=batch_id)
        tails = old.drop("total_cycles", "current_degradation")
        tails = tails.unionByName(new.select(*tails.columns))
        write_version(MO.prediction_history(tails, history, current).join(current, "unit_id"),
                      f"{out_dir}/history", batch_id)

        # A dropped row is a repeat when its reading_id was accepted before. This micro-batch's
        # accepted readings are still at hand; only those of earlier ones are read.
        dropped = arrivals.filter("NOT accepted")
        stored = read_appended(spark, f"{out_dir}/accepted", ACCEPTED_SCHEMA, below=batch_id)
        stored = same_arrivals(stored.unionByName(accepted), dropped, "ingested_at")
        seen = (stored.select("reading_id").join(dropped.select("reading_id"), "reading_id", "left_semi")
                .dropDuplicates(["reading_id"]).withColumn("_seen", F.lit(True)))
        partial = dropped.join(seen, "reading_id", "left").groupBy("unit_id").agg(
            F.count_if(F.col("_seen").isNotNull()).cast("bigint").alias("n_repeated"),
            F.count_if(F.col("_seen").isNull()).cast("bigint").alias("n_late"),
            F.max("seq").alias("last_dropped_seq"))
        old_late = read_version(spark, f"{out_dir}/late", LATE_SCHEMA, below=batch_id)
        merged = old_late.unionByName(partial).groupBy("unit_id").agg(
            F.sum("n_repeated").cast("bigint").alias("n_repeated"),
            F.sum("n_late").cast("bigint").alias("n_late"),
            F.max("last_dropped_seq").alias("last_dropped_seq"))
        write_version(merged, f"{out_dir}/late", batch_id)
        for kept in (arrivals, lived, now):
            kept.unpersist()
    return handle


def start_monitor(spark: SparkSession, raw: DataFrame, out_dir: str, checkpoint_dir: str,
                  available_now: bool = True, parts: tuple[str, ...] = ("scoring", "ordered")):
    """Start the monitoring queries over a streaming DataFrame of raw readings."""
    queries = []
    if "scoring" in parts:
        w = scored_stream(raw).writeStream.foreachBatch(scoring_batch(out_dir)).option(
            "checkpointLocation", f"{checkpoint_dir}/scoring")
        w = w.trigger(availableNow=True) if available_now else w
        queries.append(w.start())
    if "ordered" in parts:
        w = ordered_stream(raw).writeStream.foreachBatch(ordered_batch(out_dir)).option(
            "checkpointLocation", f"{checkpoint_dir}/ordered").outputMode("append")
        w = w.trigger(availableNow=True) if available_now else w
        queries.append(w.start())
    return queries


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    fs, p = _fs(spark, f"{out_dir}/scored")
    if not fs.exists(p):
        return spark.createDataFrame([], "reading_id BIGINT").limit(0)
    return spark.read.parquet(f"{out_dir}/scored").select(*SCORED_COLUMNS)


# ---- payload scoring query -------------------------------------------------------------

PAYLOAD_COLUMNS = ["payload_id", "unit_id", "seq", "received_at", "rul_raw", "rul_cycles",
                   "rul_minutes", "status", "severity", "confidence", "model_active"]


def payload_batch(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = insert_absent(spark, batch, f"{out_dir}/requests", "payload_id", "received_at", batch_id)
        checked = validate_bodies(new).persist()
        write_batch(checked.filter(~F.col("valid")).select(
            "payload_id", "unit_id", "received_at", "reason", "field", "body"),
            f"{out_dir}/rejects", batch_id)
        scored = S.add_heuristic_scores(checked.filter(F.col("valid"))).select(*PAYLOAD_COLUMNS)
        write_batch(scored, f"{out_dir}/scored", batch_id)
        scored.select(flat_event_json(PAYLOAD_COLUMNS).alias("value")).write.mode(
            "overwrite").text(f"{out_dir}/events/batch_id={batch_id}")
        checked.unpersist()
        new.unpersist()
    return handle


def start_payload_scoring(spark: SparkSession, raw: DataFrame, out_dir: str, checkpoint_dir: str,
                          available_now: bool = True):
    """Validate and score arriving JSON requests; each request id is handled once."""
    from wearwatch.sources.payloads import enable_last_key_wins

    enable_last_key_wins(spark)
    w = raw.writeStream.foreachBatch(payload_batch(out_dir)).option(
        "checkpointLocation", f"{checkpoint_dir}/payloads")
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()

