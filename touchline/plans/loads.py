"""Loading landed documents into the raw tables, and the daily job around it.

A raw state is a set of table locations. A load reads one state and writes
the tables it changes to fresh folders, returning the next state; the prior
folders are never touched, so a failed or interrupted load leaves a readable
state behind and rerunning it is safe (upserts and keyed slice replacements
are idempotent).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import variant as vj
from touchline.operators import documents as docs_op
from touchline.operators import merge
from touchline.operators import quality
from touchline.plans import checks, models
from touchline.session import work_dir
from touchline.sources import tables

MATCH_UPDATE_COLS, TEAM_UPDATE_COLS = schemas.MATCH_UPDATE_COLS, schemas.TEAM_UPDATE_COLS
DOC_ORDER = ["extraction_date", "fetched_at", "file_path"]


@dataclass(frozen=True)
class RawState:
    """Locations of the five raw tables; the load log may span several folders."""

    matches: tuple[str, ...]
    teams: tuple[str, ...]
    standings: tuple[str, ...]
    scorers: tuple[str, ...]
    audit: tuple[str, ...]

    @classmethod
    def at(cls, root: str) -> "RawState":
        """The state whose five tables live directly below ``root``."""
        paths = [(tables.table_path(root, n),) for n in
                 ("match_records", "team_records", "standing_records", "scorer_records", "load_audit")]
        return cls(*paths)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        stored = schemas.RAW_TABLE_NAMES[name]
        return spark.read.schema(schemas.TABLES[stored]).parquet(*getattr(self, _FIELD[name]))


_FIELD = {"matches": "matches", "teams": "teams", "standings": "standings", "scorers": "scorers",
          "extraction_log": "audit"}


@dataclass
class LoadResult:
    """Outcome of one load: the log rows it wrote, whether it stopped, and the next state."""

    log: DataFrame
    failed: bool
    state: RawState
    failed_file: str | None = None


class LoadFailed(RuntimeError):
    """Raised by jobs that must stop when a document is rejected."""


def default_loaded_at(extraction_date) -> str | None:
    """The morning run after a folder date: 07:00 UTC on the following day; None without a date."""
    if extraction_date is None:
        return None
    day = dt.date.fromisoformat(str(extraction_date)) + dt.timedelta(days=1)
    return f"{day.isoformat()} 07:00:00"


def select_documents(snapshots: DataFrame, codes: list[str], extraction_date) -> DataFrame:
    """Landed documents of the given competitions and one folder date (codes compare exactly).

    Without a date there are none, so codes that have no folder load nothing.
    """
    day = F.lit(None if extraction_date is None else str(extraction_date)).cast("date")
    return snapshots.where(F.col("competition_code").isin(*codes) & (F.col("extraction_date") == day))


def read_snapshots(snapshots: DataFrame, codes: list[str], extraction_date) -> DataFrame:
    """Documents for chosen competitions and one date, competition from the folder."""
    return select_documents(snapshots, codes, extraction_date).select(
        "competition_code", "extraction_date", "endpoint", "body")


def newest_folder_date(snapshots: DataFrame, codes: list[str]):
    """Latest folder date landed for any of the codes (one scalar), or None."""
    return snapshots.where(F.col("competition_code").isin(*codes)).agg(F.max("extraction_date")).first()[0]


def newest_accepted_date(snapshots: DataFrame, codes: list[str]):
    """Latest folder date on which the codes have documents and none is rejected (one scalar), or None."""
    checked = docs_op.validate_documents(docs_op.parse_documents(
        snapshots.where(F.col("competition_code").isin(*codes)).withColumn("_seq", F.lit(0))))
    rejected = checked.groupBy("extraction_date").agg(F.count("reason").alias("rejected"))
    return rejected.where("rejected = 0").agg(F.max("extraction_date")).first()[0]


def _sequence(selected: DataFrame, codes: list[str]) -> DataFrame:
    """Processing order: competitions as listed, then matches, teams, standings, scorers.

    The order is computed on file metadata only (a handful of rows per load),
    then joined back to the documents, so no task ever holds all bodies.
    """
    code_rank = F.array_position(F.array(*[F.lit(c) for c in codes]), F.col("competition_code"))
    ep_rank = F.array_position(F.array(*[F.lit(e) for e in schemas.ENDPOINTS]), F.col("endpoint"))
    meta = selected.select("file_path", code_rank.alias("_c"), ep_rank.alias("_e"))
    seq = meta.select("file_path", F.row_number().over(Window.orderBy("_c", "_e", "file_path")).cast("int")
                      .alias("_seq"))
    return selected.join(F.broadcast(seq), "file_path")


def checked_documents(spark: SparkSession, selected: DataFrame, codes: list[str]) -> DataFrame:
    """Sequenced documents of one load with their verdicts (``reason``, ``records``) and parsed body.

    See ``with_verdicts``.
    """
    return with_verdicts(_sequence(selected, codes))[0]


VERDICT_COLUMNS = ["file_path", "competition_code", "endpoint", "_seq", "reason", "records"]


def verdicts_of(sequenced: DataFrame) -> DataFrame:
    """Validates documents once and writes one small row for each."""
    return merge.materialize(docs_op.validate_documents(docs_op.parse_documents(sequenced)).select(*VERDICT_COLUMNS))


def with_verdicts(sequenced: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed documents carrying a verdict computed and written once, and the verdict table itself.

    Validation runs once over the documents and only its small result (one
    row per document: order, reason, input rows) is written. The returned
    documents re-parse bodies lazily and join that verdict back, so later steps
    filter on a stored column instead of re-deriving the rules, and nothing
    writes parsed documents.
    """
    verdicts = verdicts_of(sequenced)
    joined = sequenced.join(verdicts.select("file_path", "reason", "records"), "file_path")
    return docs_op.parse_documents(joined), verdicts


def _write(df: DataFrame, path: str) -> tuple[str, ...]:
    df.write.mode("errorifexists").parquet(path)
    return (path,)


def apply_documents(spark: SparkSession, state: RawState, checked: DataFrame, loaded_at, out_root: str,
                    endpoints: set[str] | None = None) -> RawState:
    """Apply valid, sequenced documents to the state and write the changed tables.

    ``checked`` holds parsed documents with ``_seq`` (apply order) and a NULL
    ``reason``. Matches and teams are upserted; standings and scorers replace
    their delivered slices. ``endpoints``, when given, names the endpoints
    that have documents, so the others are skipped without running a job.
    Returns the next state.
    """
    next_state = state

    def has(endpoint: str, frame: DataFrame) -> bool:
        if endpoints is not None and endpoint not in endpoints:
            return False
        return not frame.isEmpty()

    by_ep = {e: checked.where(F.col("endpoint") == e) for e in schemas.ENDPOINTS}

    matches_batch = docs_op.flatten_matches(by_ep["matches"])
    if has("matches", matches_batch):
        prior = state.read(spark, "matches")
        new = merge.upsert(prior, matches_batch.drop("file_path", "extraction_date", "fetched_at"),
                           "id", MATCH_UPDATE_COLS, ["_seq", "position"], loaded_at)
        next_state = replace(next_state, matches=_write(new, f"{out_root}/match_records.parquet"))

    teams_batch = docs_op.flatten_teams(by_ep["teams"])
    if has("teams", teams_batch):
        prior = state.read(spark, "teams")
        new = merge.upsert(prior, teams_batch.drop("file_path", "extraction_date", "fetched_at"),
                           "id", TEAM_UPDATE_COLS, ["_seq", "position"], loaded_at)
        next_state = replace(next_state, teams=_write(new, f"{out_root}/team_records.parquet"))

    for name, stored, flatten in (("standings", "standing_records", standing_entries),
                                  ("scorers", "scorer_records", scorer_entries)):
        slice_docs = slice_documents(by_ep[name])
        if not has(name, slice_docs):
            continue
        prior = state.read(spark, name)
        first_id = merge.next_ids(prior) + 1
        new = merge.replace_slices(prior, flatten(by_ep[name]), slice_docs, loaded_at, first_id)
        next_state = replace(next_state, **{_FIELD[name]: _write(new, f"{out_root}/{stored}.parquet")})
    return next_state


def slice_documents(docs: DataFrame) -> DataFrame:
    """One row per document with a non-empty list: its slice keys, order and row count."""
    season = vj.integer_at(F.col("doc"), schemas.ENVELOPE_SEASON.path)
    return (docs.where(F.col("records").isNotNull() & _non_empty_list(F.col("doc"), F.col("endpoint")))
            .select("file_path", "competition_code", season.alias("season_id"), "_seq",
                    F.col("records").cast("long").alias("_rows")))


def _non_empty_list(doc, endpoint):
    key = F.when(endpoint == "standings", F.try_variant_get(doc, "$.standings", "array<variant>")).otherwise(
        F.try_variant_get(doc, "$.scorers", "array<variant>"))
    return F.coalesce(F.size(key) > 0, F.lit(False))


def standing_entries(docs: DataFrame) -> DataFrame:
    """Standings entries with their 0-based row index within the document."""
    groups = F.coalesce(vj.array_at(F.col("doc"), "$.standings"), F.array().cast("array<variant>"))
    sizes = F.transform(groups, lambda g: F.coalesce(F.size(vj.array_at(g, "$.table")), F.lit(0)))
    # Each group's entries follow those of all groups before it.
    flat = docs_op.flatten_standings(docs.withColumn("_sizes", sizes))
    before = F.aggregate(F.slice("_sizes", F.lit(1), F.col("group_position")), F.lit(0), lambda a, b: a + b)
    return flat.withColumn("_index", (before + F.col("entry_position")).cast("long")).drop("_sizes")


def scorer_entries(docs: DataFrame) -> DataFrame:
    return docs_op.flatten_scorers(docs).withColumn("_index", F.col("position").cast("long"))


def audit_rows(checked: DataFrame, loaded_at, first_id: int) -> DataFrame:
    """One load-log row per attempted document, ids in processing order from ``first_id``."""
    ok = F.col("reason").isNull()
    return checked.select(
        (F.lit(first_id) + F.col("_seq") - 1).cast("long").alias("id"), "competition_code", "endpoint",
        F.when(ok, F.col("records")).otherwise(F.lit(0)).cast("int").alias("records_loaded"),
        F.when(ok, F.lit("success")).otherwise(F.lit("error")).alias("status"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.concat(F.lit("rejected: "), F.col("reason")))
        .alias("error_message"),
        merge.loaded_at_literal(loaded_at).alias("extracted_at"))


def append_log(state: RawState, rows: DataFrame, path: str) -> RawState:
    """Add rows to the load log as one more folder at ``path``; earlier rows are never rewritten."""
    return replace(state, audit=state.audit + _write(rows, path))


def snapshot_load(spark: SparkSession, state: RawState, snapshots: DataFrame, codes: list[str],
                  extraction_date, loaded_at, out_root: str) -> LoadResult:
    """Load one date's documents for the codes, stopping at the first rejected document.

    Documents before the first rejection are applied; the rejection is logged as
    an error and nothing after it is applied or logged.
    """
    checked, verdicts = with_verdicts(_sequence(select_documents(snapshots, codes, extraction_date), codes))
    files = verdicts.collect()  # one small row per document of this load
    failed = min((r for r in files if r.reason is not None), key=lambda r: r._seq, default=None)
    failed_seq = None if failed is None else failed._seq
    failed_file = None if failed is None else failed.file_path
    applied = checked if failed_seq is None else checked.where(F.col("_seq") < failed_seq)
    endpoints = {r.endpoint for r in files if r.reason is None and (failed_seq is None or r._seq < failed_seq)}
    next_state = apply_documents(spark, state, applied.where(F.col("reason").isNull()), loaded_at, out_root,
                                 endpoints)
    logged = verdicts if failed_seq is None else verdicts.where(F.col("_seq") <= failed_seq)
    first_audit_id = merge.next_ids(state.read(spark, "extraction_log")) + 1
    next_state = append_log(next_state, audit_rows(logged, loaded_at, first_audit_id), f"{out_root}/load_audit_rows.parquet")
    log = logged.select(F.col("_seq").alias("seq"), "competition_code", "endpoint",
                        F.when(F.col("reason").isNull(), "success").otherwise("error").alias("status"),
                        F.when(F.col("reason").isNull(), F.col("records")).otherwise(0).cast("int")
                        .alias("records_loaded"))
    return LoadResult(log=log, failed=failed_seq is not None, state=next_state, failed_file=failed_file)


def backfill_load(spark: SparkSession, state: RawState, snapshots: DataFrame, codes: list[str],
                  first_date, last_date, out_root: str, loaded_at_for=default_loaded_at) -> tuple[DataFrame, RawState]:
    """Run the daily load once per folder date, oldest first, each from the state the last one left."""
    first, last = (F.lit(None if d is None else str(d)).cast("date") for d in (first_date, last_date))
    dates = [r[0] for r in (snapshots.where(F.col("competition_code").isin(*codes)
                                            & F.col("extraction_date").between(first, last))
                            .select("extraction_date").distinct().orderBy("extraction_date").collect())]
    logs = []
    for day in dates:
        result = snapshot_load(spark, state, snapshots, codes, day, loaded_at_for(day), f"{out_root}/{day}")
        logs.append(result.log.withColumn("extraction_date", F.lit(str(day)).cast("date")))
        state = result.state
    if not logs:
        empty = spark.createDataFrame([], "extraction_date date, seq int, competition_code string, endpoint string, "
                                          "status string, records_loaded int")
        return empty, state
    out = logs[0]
    for frame in logs[1:]:
        out = out.unionByName(frame)
    return out.select("extraction_date", "seq", "competition_code", "endpoint", "status", "records_loaded"), state


@dataclass
class RefreshResult:
    """A daily run that passed: its written check rows and its load."""

    checks: DataFrame
    load: LoadResult


def daily_refresh(spark: SparkSession, state: RawState, snapshots: DataFrame, codes: list[str],
                  extraction_date, loaded_at, out_root: str) -> RefreshResult:
    """Load the date, publish the seven models over the new state and run the 21 checks.

    Raises ``LoadFailed`` at a rejected document, before any model is published.
    Raises ``DataQualityError`` when a check fails; by then the models are
    published and the check rows written below ``out_root``.
    """
    load = snapshot_load(spark, state, snapshots, codes, extraction_date, loaded_at, out_root)
    if load.failed:
        raise LoadFailed(f"load stopped at rejected document {load.failed_file}")
    s = load.state
    models.publish_models(spark, {"match_records": s.matches, "team_records": s.teams,
                                  "standing_records": s.standings, "scorer_records": s.scorers})
    built = models.build_models(*(s.read(spark, name) for name in ("matches", "teams", "standings", "scorers")))
    results = spark.read.parquet(*_write(checks.check_suite(built), f"{out_root}/check_results.parquet"))
    quality.raise_on_failures(results)
    return RefreshResult(checks=results, load=load)


def match_changes(prior: DataFrame, new: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """What an upsert changed: inserted ids, and ids whose status, scores or winner differ."""
    cols = ["status", "home_score", "away_score", "winner"]
    ids = batch_ids.select("id").distinct()
    old = prior.join(ids, "id", "left_semi").select("id", *[F.col(c).alias(f"old_{c}") for c in cols])
    cur = new.join(ids, "id", "left_semi").select("id", *[F.col(c).alias(f"new_{c}") for c in cols],
                                                      F.lit(True).alias("_present"))
    both = cur.join(old.withColumn("_was", F.lit(True)), "id", "left")
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = F.when(F.col("_was").isNull(), "insert").when(differs, "update")
    return (both.withColumn("change_type", change).where(F.col("change_type").isNotNull())
            .select("id", "change_type", "old_status", "new_status", "old_home_score", "new_home_score",
                    "old_away_score", "new_away_score", "old_winner", "new_winner"))


def status_history(snapshots: DataFrame) -> DataFrame:
    """Dated versions of each match's status and score across daily documents.

    Only the last observation of an id per folder date counts; consecutive
    observed dates with equal values merge into one version. Windows are
    partitioned by match id, so each holds one match's history.
    """
    obs = docs_op.flatten_matches(docs_op.parse_documents(snapshots))
    vals = ["status", "home_score", "away_score", "winner"]
    daily = (obs.groupBy("id", "extraction_date")
             .agg(F.max_by(F.struct(*vals), F.struct("fetched_at", "file_path", "position")).alias("v"))
             .select("id", "extraction_date", *[F.col(f"v.{c}").alias(c) for c in vals]))
    w = Window.partitionBy("id").orderBy("extraction_date")
    same = F.lit(True)
    for c in vals:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = daily.withColumn("_new", F.when(F.lag("extraction_date").over(w).isNull(), True).otherwise(~same))
    versions = starts.where("_new").select("id", *vals, F.col("extraction_date").alias("valid_from"))
    vw = Window.partitionBy("id").orderBy("valid_from")
    return versions.select("id", *vals, "valid_from", F.lead("valid_from").over(vw).alias("valid_to"),
                           F.lead("valid_from").over(vw).isNull().alias("is_current"))


# Path-level entry points. Each reads the raw tables and landed documents below
# ``root`` and writes new tables below the session's checkpoint folder.

DAILY_CODES = ["WC", "BSA"]


def run_snapshot_read(spark: SparkSession, root: str, codes: list[str] | None = None,
                      extraction_date=None) -> DataFrame:
    codes = codes or ["WC"]
    snaps = tables.snapshot_files(spark, root)
    day = extraction_date or newest_folder_date(snaps, codes)
    return read_snapshots(snaps, codes, day)


def run_document_validation(spark: SparkSession, root: str) -> DataFrame:
    return docs_op.rejected_documents(tables.snapshot_files(spark, root))


def run_flatten_matches(spark: SparkSession, root: str) -> DataFrame:
    flat = docs_op.flatten_matches(docs_op.parse_documents(tables.snapshot_files(spark, root)))
    return flat.drop("extraction_date", "fetched_at")


def run_flatten_teams(spark: SparkSession, root: str) -> DataFrame:
    flat = docs_op.flatten_teams(docs_op.parse_documents(tables.snapshot_files(spark, root)))
    return flat.drop("extraction_date", "fetched_at")


def run_flatten_standings(spark: SparkSession, root: str) -> DataFrame:
    flat = docs_op.flatten_standings(docs_op.parse_documents(tables.snapshot_files(spark, root)))
    return flat.drop("extraction_date", "fetched_at")


def run_flatten_scorers(spark: SparkSession, root: str) -> DataFrame:
    flat = docs_op.flatten_scorers(docs_op.parse_documents(tables.snapshot_files(spark, root)))
    return flat.drop("extraction_date", "fetched_at")


def _landed(spark: SparkSession, root: str, endpoint: str) -> DataFrame:
    """Every landed document of one endpoint, with its apply order as a sortable key.

    The endpoint filter reaches the Parquet scan, so other endpoints' bodies
    are never read. The key is the (date, fetch time, path) struct itself
    rather than a dense number, so ordering the whole landing history needs no
    single-task window.
    """
    return tables.snapshot_files(spark, root).where(F.col("endpoint") == endpoint).withColumn("_seq", F.struct(*DOC_ORDER))


def _batch_loaded_at(snaps: DataFrame) -> str:
    return default_loaded_at(snaps.agg(F.max("extraction_date")).first()[0])


def _upserted(spark: SparkSession, root: str, endpoint: str, stored: str, flatten, updated: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Prior state, the merged state written as a table, and the batch ids.

    Bodies are parsed once: checked, flattened and folded to one row per id in the same pass.
    """
    prior = tables.read_table(spark, root, stored)
    batch = flatten(docs_op.parse_documents(_landed(spark, root, endpoint)))
    frozen = [c for c in prior.columns if c not in (*updated, "id", "extracted_at")]
    folded = merge.materialize(merge.fold_batch(batch, "id", frozen, updated, ["_seq", "position"]))
    new = merge.apply_fold(prior, folded, "id", updated, _batch_loaded_at(tables.snapshot_files(spark, root)))
    path, = _write(new, f"{work_dir(spark, 'upsert-' + endpoint)}/{stored}.parquet")
    return prior, spark.read.schema(schemas.TABLES[stored]).parquet(path), folded.select("id")


def upserted_matches(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Prior match state, the merged state written as a table, and the batch ids."""
    return _upserted(spark, root, "matches", "match_records", docs_op.flatten_matches, MATCH_UPDATE_COLS)


def run_upsert_matches(spark: SparkSession, root: str) -> DataFrame:
    return upserted_matches(spark, root)[1]


def run_match_change_log(spark: SparkSession, root: str) -> DataFrame:
    prior, new, ids = upserted_matches(spark, root)
    return match_changes(prior, new, ids)


def run_upsert_teams(spark: SparkSession, root: str) -> DataFrame:
    return _upserted(spark, root, "teams", "team_records", docs_op.flatten_teams, TEAM_UPDATE_COLS)[1]


def _replaced(spark: SparkSession, root: str, name: str, stored: str, entries_of) -> DataFrame:
    """The state after all documents' slices; rejected documents and those without a list are parsed only once."""
    landed = _landed(spark, root, name)
    checked = docs_op.validate_documents(docs_op.parse_documents(landed))
    slices = merge.materialize(slice_documents(checked.where(F.col("reason").isNull())))
    valid = landed.join(slices.select("file_path"), "file_path", "left_semi").withColumn("reason", F.lit(None).cast("string"))
    prior = tables.read_table(spark, root, stored)
    new = merge.replace_slices(prior, entries_of(docs_op.parse_documents(valid)), slices,
                               _batch_loaded_at(tables.snapshot_files(spark, root)), merge.next_ids(prior) + 1)
    path, = _write(new, f"{work_dir(spark, 'replace-' + name)}/{stored}.parquet")
    return spark.read.schema(schemas.TABLES[stored]).parquet(path)


def run_replace_standings(spark: SparkSession, root: str) -> DataFrame:
    return _replaced(spark, root, "standings", "standing_records", standing_entries)


def run_replace_scorers(spark: SparkSession, root: str) -> DataFrame:
    return _replaced(spark, root, "scorers", "scorer_records", scorer_entries)


def run_load_audit_append(spark: SparkSession, root: str, codes: list[str] | None = None) -> DataFrame:
    """Log rows for one load's documents: the newest folder date of the codes (default WC)."""
    codes = codes or ["WC"]
    snaps = tables.snapshot_files(spark, root)
    day = newest_folder_date(snaps, codes)
    _, verdicts = with_verdicts(_sequence(select_documents(snaps, codes, day), codes))
    first_id = merge.next_ids(tables.load_audit(spark, root)) + 1
    log = append_log(RawState.at(root), audit_rows(verdicts, default_loaded_at(day), first_id),
                     f"{work_dir(spark, 'audit')}/load_audit.parquet")
    return log.read(spark, "extraction_log").where(F.col("id") >= first_id).drop("id")


def run_snapshot_load(spark: SparkSession, root: str, codes: list[str] | None = None) -> DataFrame:
    """Load the newest landed date of the codes (default WC) into a new state."""
    codes = codes or ["WC"]
    snaps = tables.snapshot_files(spark, root)
    day = newest_folder_date(snaps, codes)
    result = snapshot_load(spark, RawState.at(root), snaps, codes, day, default_loaded_at(day),
                           work_dir(spark, "snapshot-load"))
    return result.log


def run_backfill_load(spark: SparkSession, root: str, codes: list[str] | None = None) -> DataFrame:
    """Catch up every landed date of the scheduled competitions, oldest first."""
    codes = codes or DAILY_CODES
    snaps = tables.snapshot_files(spark, root)
    bounds = snaps.where(F.col("competition_code").isin(*codes)).agg(
        F.min("extraction_date"), F.max("extraction_date")).first()
    log, _ = backfill_load(spark, RawState.at(root), snaps, codes, bounds[0], bounds[1],
                           work_dir(spark, "backfill"))
    return log


def run_daily_refresh(spark: SparkSession, root: str, codes: list[str] | None = None) -> DataFrame:
    """Check rows of the daily job for the newest date of the scheduled competitions without a rejected file.

    The rows tell which tests failed, so a failed run returns them instead of raising.
    """
    codes = codes or DAILY_CODES
    snaps = tables.snapshot_files(spark, root)
    day = newest_accepted_date(snaps, codes)
    try:
        return daily_refresh(spark, RawState.at(root), snaps, codes, day, default_loaded_at(day),
                             work_dir(spark, "daily")).checks
    except quality.DataQualityError as failure:
        return failure.results


def run_match_status_history(spark: SparkSession, root: str) -> DataFrame:
    return status_history(tables.snapshot_files(spark, root))


def run_raw_tables_init(spark: SparkSession, root: str) -> DataFrame:
    """Declare the raw tables below ``root``, creating only those that are absent."""
    return tables.init_raw_tables(spark, root)
