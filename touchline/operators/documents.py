"""Provider documents: parse once, validate, and flatten into raw table rows.

A document row carries its landing metadata and the body parsed into a
variant. Validation is a per-document projection: higher-order functions walk
the document's own arrays inside the row, so deciding whether a multi-megabyte
document is loadable needs no explode, shuffle or join. Flattening explodes
only documents that passed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import variant as vj
from touchline.schemas import Field


DOC_META = ["file_path", "competition_code", "extraction_date", "endpoint", "fetched_at", "landed_at"]


def spread(rows: DataFrame) -> DataFrame:
    """Spread rows over every core when the scan yields fewer tasks than cores.

    Landing files are few and large, so a scan of one Parquet file can arrive
    as a single task while JSON parsing is CPU-bound. A round-robin repartition
    with an explicit count (which adaptive execution keeps) fixes that; a scan
    that is already wide enough is left as it is.
    """
    if rows.isStreaming:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() >= cores:
        return rows
    return rows.repartition(cores * 2)


def parse_documents(snapshots: DataFrame) -> DataFrame:
    """Landing rows with ``doc`` (the body as a variant, NULL unless one JSON object) in place of ``body``.

    The parse is the output of a one-element generator. Filters on values
    derived from ``doc`` then stay above it: the optimizer cannot inline the
    parse into each predicate (which would parse a body once per reference)
    or push it back into the scan, ahead of the spread.
    """
    cols = [c for c in snapshots.columns if c != "body"]
    return spread(snapshots).select(*cols, F.explode_outer(F.array(vj.parse_object(F.col("body")))).alias("doc"))


def _any(arr: Column, pred) -> Column:
    return F.coalesce(F.exists(arr, pred), F.lit(False))


def _fields_wrong(elem: Column, fields: list[Field]) -> Column:
    out = F.lit(False)
    for f in fields:
        out = out | vj.wrong_type(elem, f.path, f.kind)
    return out


def _fields_too_long(elem: Column, fields: list[Field]) -> Column:
    out = F.lit(False)
    for f in fields:
        if f.limit is not None:
            out = out | vj.too_long(elem, f.path, f.limit)
    return out


def _each(check, fields: list[Field]):
    """A one-argument predicate over an element, as Spark's higher-order functions expect."""
    return lambda x: check(x, fields)


def _not_array(doc: Column, path: str) -> Column:
    return ~vj.is_missing(doc, path) & vj.array_at(doc, path).isNull()


def rejection_reason(doc: Column, endpoint: Column) -> Column:
    """The first reason a load must reject the document, or NULL when it is loadable."""
    items = {e: vj.array_at(doc, schemas.LIST_KEYS[e]) for e in schemas.ENDPOINTS}
    fields = {"matches": schemas.MATCH_FIELDS, "teams": schemas.TEAM_FIELDS, "scorers": schemas.SCORER_FIELDS}

    not_a_list = F.lit(False)
    missing_id = F.lit(False)
    wrong = F.lit(False)
    too_long = F.lit(False)
    for e in ["matches", "teams", "scorers"]:
        is_e = endpoint == e
        arr = items[e]
        not_a_list = F.when(is_e, _not_array(doc, schemas.LIST_KEYS[e])).otherwise(not_a_list)
        if e in ("matches", "teams"):
            missing_id = F.when(is_e, _any(arr, lambda x: vj.is_missing(x, "$.id"))).otherwise(missing_id)
        envelope_wrong = vj.wrong_type(doc, schemas.ENVELOPE_SEASON.path, "long") if e == "scorers" else F.lit(False)
        wrong = F.when(is_e, envelope_wrong | _any(arr, _each(_fields_wrong, fields[e]))).otherwise(wrong)
        too_long = F.when(is_e, _any(arr, _each(_fields_too_long, fields[e]))).otherwise(too_long)

    groups = items["standings"]
    is_s = endpoint == "standings"
    group_table_not_list = _any(groups, lambda g: _not_array(g, "$.table"))
    not_a_list = F.when(is_s, _not_array(doc, "$.standings") | group_table_not_list).otherwise(not_a_list)
    s_wrong = (vj.wrong_type(doc, schemas.ENVELOPE_SEASON.path, "long")
               | _any(groups, lambda g: _fields_wrong(g, schemas.STANDING_GROUP_FIELDS)
                      | _any(vj.array_at(g, "$.table"), _each(_fields_wrong, schemas.STANDING_ENTRY_FIELDS))))
    wrong = F.when(is_s, s_wrong).otherwise(wrong)
    s_long = _any(groups, lambda g: _fields_too_long(g, schemas.STANDING_GROUP_FIELDS)
                  | _any(vj.array_at(g, "$.table"), _each(_fields_too_long, schemas.STANDING_ENTRY_FIELDS)))
    too_long = F.when(is_s, s_long).otherwise(too_long)

    return (F.when(doc.isNull(), "malformed_json").when(not_a_list, "not_a_list")
            .when(missing_id, "missing_id").when(wrong, "wrong_type").when(too_long, "too_long"))


def input_rows(doc: Column, endpoint: Column) -> Column:
    """Rows the document yields: list elements, or table entries over all standings groups."""
    standings_rows = F.aggregate(F.coalesce(vj.array_at(doc, "$.standings"), F.array().cast("array<variant>")),
                                 F.lit(0),
                                 lambda acc, g: acc + F.coalesce(F.size(vj.array_at(g, "$.table")), F.lit(0)))
    simple = F.lit(0)
    for e in ["matches", "teams", "scorers"]:
        simple = F.when(endpoint == e, F.coalesce(F.size(vj.array_at(doc, schemas.LIST_KEYS[e])), F.lit(0))).otherwise(simple)
    return F.when(endpoint == "standings", standings_rows).otherwise(simple).cast("int")


def validate_documents(docs: DataFrame) -> DataFrame:
    """Adds ``reason`` (NULL when loadable) and ``records`` (input rows, 0 when rejected)."""
    reason = rejection_reason(F.col("doc"), F.col("endpoint"))
    return (docs.withColumn("reason", reason)
            .withColumn("records", F.when(F.col("reason").isNull(), input_rows(F.col("doc"), F.col("endpoint")))
                        .otherwise(F.lit(0))))


def rejected_documents(snapshots: DataFrame) -> DataFrame:
    """One row per landed document a load must reject, with the first reason that applies."""
    checked = validate_documents(parse_documents(snapshots))
    return (checked.where(F.col("reason").isNotNull())
            .select("file_path", "competition_code", "extraction_date", "endpoint", "reason"))


def valid_documents(docs: DataFrame, endpoint: str) -> DataFrame:
    """Parsed documents of one endpoint that pass validation."""
    scoped = docs.where(F.col("endpoint") == endpoint)
    if "reason" not in scoped.columns:
        scoped = scoped.withColumn("reason", rejection_reason(F.col("doc"), F.col("endpoint")))
    return scoped.where(F.col("reason").isNull())


def _read(elem: Column, f: Field) -> Column:
    value = vj.read_field(elem, f.path, f.kind)
    if f.zero_fill:
        value = F.coalesce(value, F.lit(0))
    return value.alias(f.column)


def _order_cols(docs: DataFrame) -> list[str]:
    """Columns of a document that its rows keep, where it has them."""
    return [c for c in ("extraction_date", "fetched_at", "_seq", "_sizes") if c in docs.columns]


def flatten_matches(docs: DataFrame) -> DataFrame:
    """One typed raw match row per element of valid matches documents."""
    valid = valid_documents(docs, "matches")
    exploded = valid.select("file_path", "competition_code", *_order_cols(valid),
                            F.posexplode(vj.array_at(F.col("doc"), "$.matches")).alias("position", "elem"))
    e = F.col("elem")
    fields = {f.column: _read(e, f) for f in schemas.MATCH_FIELDS}
    return exploded.select(
        "file_path", "position", *_order_cols(valid), fields["id"], "competition_code",
        *[fields[c] for c in ["competition_name", "season_id", "season_start_date", "season_end_date", "utc_date",
                              "status", "matchday", "stage", "group_name", "home_team_id", "home_team_name",
                              "away_team_id", "away_team_name", "home_score", "away_score", "winner"]],
        F.to_json(e).alias("raw_payload"))


def flatten_teams(docs: DataFrame) -> DataFrame:
    """One typed raw team row per element of valid teams documents."""
    valid = valid_documents(docs, "teams")
    exploded = valid.select("file_path", "competition_code", *_order_cols(valid),
                            F.posexplode(vj.array_at(F.col("doc"), "$.teams")).alias("position", "elem"))
    e = F.col("elem")
    fields = {f.column: _read(e, f) for f in schemas.TEAM_FIELDS}
    return exploded.select(
        "file_path", "position", *_order_cols(valid), fields["id"], "competition_code",
        *[fields[c] for c in ["name", "short_name", "tla", "crest_url", "address", "website", "founded",
                              "club_colors", "venue"]],
        F.to_json(e).alias("raw_payload"))


def flatten_standings(docs: DataFrame) -> DataFrame:
    """Raw standings rows: groups, then table entries, with the envelope season."""
    valid = valid_documents(docs, "standings")
    season = vj.read_field(F.col("doc"), schemas.ENVELOPE_SEASON.path, "long").alias("season_id")
    groups = valid.select("file_path", "competition_code", *_order_cols(valid), season,
                          F.posexplode(vj.array_at(F.col("doc"), "$.standings")).alias("group_position", "grp"))
    g = F.col("grp")
    entries = groups.select("*", *[_read(g, f) for f in schemas.STANDING_GROUP_FIELDS],
                            F.posexplode(vj.array_at(g, "$.table")).alias("entry_position", "elem"))
    e = F.col("elem")
    return entries.select(
        "file_path", "group_position", "entry_position", *_order_cols(valid), "competition_code", "season_id",
        "stage", "group_name", *[_read(e, f) for f in schemas.STANDING_ENTRY_FIELDS],
        F.to_json(e).alias("raw_payload"))


def flatten_scorers(docs: DataFrame) -> DataFrame:
    """Raw scorer rows with the envelope season and zero-filled counters."""
    valid = valid_documents(docs, "scorers")
    season = vj.read_field(F.col("doc"), schemas.ENVELOPE_SEASON.path, "long").alias("season_id")
    exploded = valid.select("file_path", "competition_code", *_order_cols(valid), season,
                            F.posexplode(vj.array_at(F.col("doc"), "$.scorers")).alias("position", "elem"))
    e = F.col("elem")
    return exploded.select(
        "file_path", "position", *_order_cols(valid), "competition_code", "season_id",
        *[_read(e, f) for f in schemas.SCORER_FIELDS], F.to_json(e).alias("raw_payload"))
