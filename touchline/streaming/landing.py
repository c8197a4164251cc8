"""Structured Streaming over the landing area: monitors and a continuously merged match state.

Landed documents arrive as Parquet files with the ``snapshot_files`` columns
in a landing folder. Every job here keeps its progress in a checkpoint folder,
so a restarted stream neither skips nor repeats a file, and writes each
micro-batch's output to a folder named by the batch id, so a batch replayed
after a failure overwrites its own output instead of adding to it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import documents as docs_op
from touchline.operators import merge
from touchline.plans.loads import MATCH_UPDATE_COLS
from touchline.sources import store

ORDER = ["extraction_date", "fetched_at", "file_path", "position"]


def read_landing(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of documents, oldest files first."""
    reader = spark.readStream.schema(schemas.SNAPSHOT_FILES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _run(query_builder, checkpoint: str):
    """Start a stream that processes everything available, then stops."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _versioned_writer(out_dir: str):
    """foreachBatch sink writing each batch's rows to ``out_dir/batch_id=<n>`` (idempotent on replay)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def latest_version(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows of the newest batch folder written by a versioned sink."""
    versions = spark.read.parquet(out_dir)
    newest = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == newest).drop("batch_id")


# Landing monitor ---------------------------------------------------------------

def landing_stats(documents: DataFrame) -> DataFrame:
    """Per folder date and endpoint: files, rejected files, loadable rows, late files.

    Counts and sums are order-independent, so the result after the whole
    stream is the same whatever the arrival order.
    """
    checked = docs_op.validate_documents(docs_op.parse_documents(documents))
    late = F.to_date("landed_at") > F.col("extraction_date")
    return checked.groupBy("extraction_date", "endpoint").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("reason").isNotNull()).cast("long").alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("reason").isNull(), F.col("records"))), F.lit(0)).cast("long").alias("rows"),
        F.count_if(late).cast("long").alias("late"))


def run_landing_monitor(spark: SparkSession, landing_dir: str, work: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Run the monitor over everything landed so far and return its current table."""
    stats = landing_stats(read_landing(spark, landing_dir, files_per_trigger))
    out = f"{work}/landing_monitor"
    _run(stats.writeStream.outputMode("complete").foreachBatch(_versioned_writer(out)), f"{work}/checkpoints/monitor")
    return latest_version(spark, out)


# Live status counts --------------------------------------------------------------

def newest_observations(observed: DataFrame) -> DataFrame:
    """For each match its newest observation: id, seen (its place in ORDER), competition_code, status."""
    return observed.groupBy("id").agg(
        F.max_by(F.struct("competition_code", "status"), "seen").alias("_now"), F.max("seen").alias("seen")).select(
        "id", "seen", "_now.competition_code", "_now.status")


def _count_current(observed_dir: str, out_dir: str):
    """Per micro-batch: keep its newest observation of each match, then count the matches by what is newest so far.

    A batch that is replayed overwrites what it left, so nothing counts twice.
    """
    def write(documents: DataFrame, batch_id: int) -> None:
        spark = documents.sparkSession
        matches = docs_op.flatten_matches(docs_op.parse_documents(documents.where(F.col("endpoint") == "matches")))
        batch = newest_observations(matches.select("id", F.struct(*ORDER).alias("seen"), "competition_code", "status"))
        batch.write.mode("overwrite").parquet(f"{observed_dir}/batch_id={batch_id}")
        observed = spark.read.schema(batch.schema).parquet(*[f"{observed_dir}/batch_id={i}" for i in range(batch_id + 1)])
        counts = newest_observations(observed).groupBy("competition_code", "status").agg(F.count(F.lit(1)).alias("matches"))
        counts.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def run_live_status_counts(spark: SparkSession, landing_dir: str, work: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Matches per competition and status over each id's newest observation, kept live."""
    documents = read_landing(spark, landing_dir, files_per_trigger)
    out = f"{work}/live_status_counts"
    _run(documents.writeStream.foreachBatch(_count_current(f"{work}/observed_matches", out)), f"{work}/checkpoints/live")
    return latest_version(spark, out).select("competition_code", "status", "matches")


# Streamed match state ------------------------------------------------------------

def _match_frozen_cols() -> list[str]:
    return [f.name for f in schemas.MATCH_RECORDS.fields
            if f.name not in MATCH_UPDATE_COLS and f.name not in ("id", "extracted_at")]


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def _merge_into(state_dir: str, rejected_dir: str, clock: Callable[[], str]):
    """Per micro-batch: record rejected documents and write what the others change beside the state.

    A batch that is replayed although the state already has it changes nothing.
    """
    def write(documents: DataFrame, batch_id: int) -> None:
        spark = documents.sparkSession
        version = store.newest(spark, state_dir)
        if version.batch >= batch_id:
            return
        checked = docs_op.validate_documents(docs_op.parse_documents(documents.where(F.col("endpoint") == "matches")))
        (checked.where(F.col("reason").isNotNull()).select(*docs_op.DOC_META, "reason")
         .write.mode("overwrite").parquet(f"{rejected_dir}/batch_id={batch_id}"))
        fold = merge.fold_batch(docs_op.flatten_matches(checked), "id", _match_frozen_cols(), MATCH_UPDATE_COLS, ORDER)
        label = store.new_label(f"batch-{batch_id}")
        version = version.with_changes(fold, "streamed_matches", clock(), label).merged(spark, "streamed_matches", label)
        replace(version, batch=batch_id).commit(spark)
    return write


def run_stream_load_matches(spark: SparkSession, initial: DataFrame, landing_dir: str, work: str,
                            files_per_trigger: int | None = None, clock: Callable[[], str] = _now) -> DataFrame:
    """Keep a stored match state current from landed matches documents, in any arrival order.

    The state lies below ``work`` and starts from ``initial``; later runs go on from what they find. Batches write only
    their changes, and the state table is written once all of them are in. The outcome depends
    on the documents' (date, fetch time, path, position) order only, never on their arrival. ``clock`` gives the load
    time of a batch in UTC.
    """
    state = f"{work}/match_state"
    if store.newest(spark, state) is None:
        unseen = [F.lit(None).cast(schemas.OBSERVED).alias(c) for c in ("first_seen", "last_seen")]
        store.create(spark, state, {"streamed_matches": initial.select(*schemas.MATCH_RECORDS.names, *unseen)})
    documents = read_landing(spark, landing_dir, files_per_trigger)
    _run(documents.writeStream.foreachBatch(_merge_into(state, f"{work}/rejected_documents", clock)), f"{work}/checkpoints/matches")
    version = store.newest(spark, state)
    merged = version.merged(spark, "streamed_matches", store.new_label("state"), most=0)
    if merged != version:
        version = merged.commit(spark)
    return version.read(spark, "streamed_matches", columns=schemas.MATCH_RECORDS.names)
