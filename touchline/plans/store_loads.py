"""Daily loads into raw tables that are kept in one folder from day to day.

Each load finds the state that the last completed one left, writes what its date's documents change in the tables, and
switches to the new state as its last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import documents as docs_op
from touchline.operators import merge
from touchline.plans import loads
from touchline.session import work_dir
from touchline.sources import store, tables


def admitted(verdicts: DataFrame) -> DataFrame:
    """The documents each competition's load attempts: all up to its first rejected one, with that one."""
    stops = verdicts.where(F.col("reason").isNotNull()).groupBy("competition_code").agg(F.min("_seq").alias("_stop"))
    return verdicts.join(stops, "competition_code", "left").where("_stop IS NULL OR _seq <= _stop").drop("_stop")


def logged(attempted: DataFrame, loaded_at, first_id: int) -> DataFrame:
    """Load-log rows with ids in the documents' order."""
    numbered = merge.document_offsets(attempted.withColumn("_one", F.lit(1)), ["_seq"], "_one")
    return loads.audit_rows(numbered.withColumn("_seq", F.col("_offset") + 1), loaded_at, first_id)


def touched(version: store.Version, name: str, keys: DataFrame) -> set[int]:
    """The parts in which these keys lie; never more than the store has."""
    return {r[0] for r in keys.select(version.part(name)).distinct().collect()}


def merged(spark: SparkSession, version: store.Version, documents: DataFrame, endpoints: set[str], loaded_at,
           label: str) -> store.Version:
    """Applies valid documents in ``_seq`` order; only what they touch is written.

    ``endpoints`` names those that have documents.
    """
    for endpoint, name, flatten, updated in (
            ("matches", "match_records", docs_op.flatten_matches, loads.MATCH_UPDATE_COLS),
            ("teams", "team_records", docs_op.flatten_teams, loads.TEAM_UPDATE_COLS)):
        if endpoint in endpoints:
            frozen = [c for c in schemas.TABLES[name].names if c not in (*updated, "id", "extracted_at")]
            batch = flatten(documents.where(F.col("endpoint") == endpoint))
            folded = merge.fold_batch(batch, "id", frozen, updated, ["_seq", "position"])
            version = version.with_changes(folded, name, loaded_at, label).merged(spark, name, label)
    for endpoint, name, entries in (("standings", "standing_records", loads.standing_entries),
                                    ("scorers", "scorer_records", loads.scorer_entries)):
        if endpoint in endpoints:
            own = documents.where(F.col("endpoint") == endpoint)
            slices = merge.materialize(loads.slice_documents(own))
            parts = touched(version, name, slices)
            first_id = merge.next_ids(version.read(spark, name)) + 1
            new = merge.replace_slices(version.read(spark, name, parts), entries(own), slices, loaded_at, first_id)
            version = version.with_parts(name, parts, new, label)
    return version


def load_day(spark: SparkSession, root: str, snapshots: DataFrame, extraction_date, loaded_at) -> store.Version:
    """Loads one folder date's documents of all competitions into the store at ``root``.

    Competitions load in ascending order of their codes. A rejected document ends its own competition's load and is
    logged; what came before it stays. Nothing changes for readers until all tables are written.
    """
    version = store.newest(spark, root)
    if version is None:
        raise ValueError(f"{root} holds no raw tables")
    rank = F.array_position(F.lit(schemas.ENDPOINTS), F.col("endpoint"))
    selected = snapshots.where(F.col("extraction_date") == F.lit(str(extraction_date)).cast("date")).withColumn(
        "_seq", F.struct("competition_code", rank.alias("endpoint_rank"), "file_path"))
    label = store.new_label(str(extraction_date))
    attempted = merge.materialize(admitted(loads.verdicts_of(selected)))
    valid = attempted.where(F.col("reason").isNull())
    documents = docs_op.parse_documents(selected.join(valid.select("file_path", "reason", "records"), "file_path"))
    endpoints = {r.endpoint for r in valid.select("endpoint").distinct().collect()}
    first_id = merge.next_ids(version.read(spark, "load_audit")) + 1
    version = merged(spark, version, documents, endpoints, loaded_at, label)
    return version.with_log(logged(attempted, loaded_at, first_id), label).commit(spark)


def load_days(spark: SparkSession, root: str, snapshots: DataFrame) -> None:
    """One load for each folder date, oldest first, at 07:00 of that date."""
    dates = snapshots.select("extraction_date").distinct().orderBy("extraction_date").collect()
    for (day,) in dates:
        load_day(spark, root, snapshots, day, f"{day} 07:00:00")


def stored_matches(spark: SparkSession, root: str) -> DataFrame:
    """The match table as the last completed load left it."""
    return store.newest(spark, root).read(spark, "match_records", columns=[
        "id", "competition_code", "season_id", "utc_date", "status", "home_team_id", "home_team_name", "away_team_id",
        "away_team_name", "home_score", "away_score", "winner", "extracted_at"])


def run_persistent_daily_loads(spark: SparkSession, root: str) -> DataFrame:
    """Stores the raw tables of ``root`` in a fresh folder and loads every landed date into them."""
    kept = work_dir(spark, "raw-store")
    store.create(spark, kept, {name: tables.read_table(spark, root, name) for name in schemas.RAW_TABLE_NAMES.values()})
    load_days(spark, kept, tables.snapshot_files(spark, root))
    return stored_matches(spark, kept)


def rebuild(spark: SparkSession, root: str, documents: DataFrame, loaded_at) -> store.Version:
    """Builds the raw tables from nothing out of landed documents, in a fresh store at ``root``.

    Documents apply by folder date, then competition. A rejected one is logged and changes nothing. Without documents
    the tables are empty.
    """
    empty = {name: tables.empty_table(spark, name) for name in schemas.RAW_TABLE_NAMES.values()}
    version, label = store.create(spark, root, empty), store.new_label("rebuild")
    ordered = documents.withColumn("_seq", F.struct("extraction_date", "competition_code", "file_path"))
    verdicts = loads.verdicts_of(ordered)
    valid = verdicts.where(F.col("reason").isNull())
    parsed = docs_op.parse_documents(ordered.join(valid.select("file_path", "reason", "records"), "file_path"))
    endpoints = {r.endpoint for r in valid.select("endpoint").distinct().collect()}
    version = merged(spark, version, parsed, endpoints, loaded_at, label)
    return version.with_log(logged(verdicts, loaded_at, 1), label).commit(spark)
