"""State changes of the raw tables: keyed upserts, slice replacement and surrogate ids.

A load never edits a table in place. Each operator returns the next state as
a DataFrame that the caller writes to a new folder, so a failed write leaves
the prior state readable.

The batch (one load's documents) is written once before it meets the state, so
Spark knows its size: it ships a small batch to the state, which then needs no
shuffle, and sort-merges a large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import work_dir


def loaded_at_literal(loaded_at) -> Column:
    """A load time as TIMESTAMP_NTZ, taken as written (no zone shift); NULL when there is none."""
    return F.lit(None if loaded_at is None else str(loaded_at)).cast("timestamp_ntz")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and scan it back.

    The returned DataFrame starts from a plain Parquet scan, so its plan keeps
    no reference to how it was computed: iterative jobs stay at a constant plan
    size, and a lost executor costs a re-read rather than a recomputation.
    """
    path = work_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_batch(batch: DataFrame, key: str, frozen: list[str], update_cols: list[str],
               order: list[str]) -> DataFrame:
    """Collapse batch rows to one per key: first frozen values and last updated values, with their order keys."""
    order_key = F.struct(*order)
    return batch.groupBy(key).agg(
        F.min_by(F.struct(*frozen), order_key).alias("_first"), F.min(order_key).alias("_first_key"),
        F.max_by(F.struct(*update_cols), order_key).alias("_last"), F.max(order_key).alias("_last_key"))


def upsert(state: DataFrame, batch: DataFrame, key: str, update_cols: list[str], order: list[str],
           loaded_at) -> DataFrame:
    """Insert new keys and update only ``update_cols`` of known keys, as ordered statements would.

    ``batch`` rows apply in ``order``. For a key already in ``state`` the frozen
    columns keep the state's values and the updated columns take the batch's
    last values, NULL included. A new key takes all columns from its first batch
    row, then the updated columns from its last. Touched rows get ``loaded_at``
    as ``extracted_at``; untouched rows are copied unchanged.
    """
    frozen = [c for c in state.columns if c not in update_cols and c not in (key, "extracted_at")]
    folded = materialize(fold_batch(batch, key, frozen, update_cols, order))
    return apply_fold(state, folded, key, update_cols, loaded_at)


def apply_fold(state: DataFrame, folded: DataFrame, key: str, update_cols: list[str], loaded_at) -> DataFrame:
    """Merge a folded batch (one row per key) into the state; see ``upsert``.

    Known keys are updated by a left join from the state and new keys are added
    by an anti join, so neither join has to shuffle the state for a small fold.
    ``loaded_at`` None leaves ``extracted_at`` of the folded rows unset (NULL).
    """
    columns = state.columns
    stamp = loaded_at_literal(loaded_at)

    def pick(c: str, touched: Column, from_state: Column) -> Column:
        if c == key:
            return F.coalesce(F.col(f"_s_{key}"), F.col(f"_b_{key}")).alias(c)
        if c == "extracted_at":
            return F.when(touched, stamp).otherwise(F.col("_s_extracted_at")).alias(c)
        if c in update_cols:
            return F.when(touched, F.col(f"_last.{c}")).otherwise(F.col(f"_s_{c}")).alias(c)
        return F.when(from_state, F.col(f"_s_{c}")).otherwise(F.col(f"_first.{c}")).alias(c)

    s = state.select(*[F.col(c).alias(f"_s_{c}") for c in columns])
    b = folded.select(F.col(key).alias(f"_b_{key}"), "_first", "_last")
    touched = F.col(f"_b_{key}").isNotNull()
    kept = s.join(b, F.col(f"_s_{key}") == F.col(f"_b_{key}"), "left").select(
        *[pick(c, touched, F.lit(True)) for c in columns])
    known = state.select(F.col(key).alias(f"_k_{key}")).join(
        b.select(f"_b_{key}"), F.col(f"_k_{key}") == F.col(f"_b_{key}"), "left_semi")
    fresh = b.join(known, F.col(f"_b_{key}") == F.col(f"_k_{key}"), "left_anti").select(
        "*", *[F.lit(None).cast(state.schema[c].dataType).alias(f"_s_{c}") for c in columns])
    return kept.unionByName(fresh.select(*[pick(c, F.lit(True), F.lit(False)) for c in columns]))


def apply_in_any_order(state: DataFrame, folded: DataFrame, key: str, update_cols: list[str], loaded_at) -> DataFrame:
    """Merge a folded batch into a state that remembers where its values come from, whatever the order of batches.

    ``first_seen`` and ``last_seen`` of a state row are the order keys of its frozen and of its updated values. Frozen
    values give way only to earlier ones, and never where ``first_seen`` is NULL; updated values give way to later ones.
    ``loaded_at`` is one time for all rows or a column of ``folded``.
    """
    s, b = state.alias("s"), folded.withColumnRenamed(key, "_key").alias("b")
    known, touched = F.col(f"s.{key}").isNotNull(), F.col("_key").isNotNull()
    earlier = touched & (~known | F.coalesce(F.col("_first_key") < F.col("s.first_seen"), F.lit(False)))
    later = touched & F.coalesce(F.col("_last_key") >= F.col("s.last_seen"), F.lit(True))
    stamp = loaded_at if isinstance(loaded_at, Column) else loaded_at_literal(loaded_at)
    new = {key: F.coalesce(f"s.{key}", "_key"), "first_seen": F.when(earlier, F.col("_first_key")).otherwise(F.col("s.first_seen")),
           "last_seen": F.when(later, F.col("_last_key")).otherwise(F.col("s.last_seen")),
           "extracted_at": F.when(touched, stamp).otherwise(F.col("s.extracted_at"))}
    for c in state.columns:
        if c not in new:
            newer, source = (later, "_last") if c in update_cols else (earlier, "_first")
            new[c] = F.when(newer, F.col(f"{source}.{c}")).otherwise(F.col(f"s.{c}"))
    return s.join(b, F.col(f"s.{key}") == F.col("_key"), "full_outer").select(*(new[c].alias(c) for c in state.columns))


def changes_of(folded: DataFrame, key: str, number: int, loaded_at) -> DataFrame:
    """A folded batch as rows to keep beside a state: with the number and the time of the load that brings them."""
    loaded = F.struct(F.lit(number).cast("long").alias("number"), loaded_at_literal(loaded_at).alias("at"))
    return folded.select(key, "_first", "_first_key", "_last", "_last_key", loaded.alias("_loaded"))


def apply_changes(state: DataFrame, changes: DataFrame, key: str, update_cols: list[str]) -> DataFrame:
    """Merge the changes of any number of loads into the state, with the result of merging them one after the other.

    Where the state has ``first_seen`` and ``last_seen``, the order keys decide as in ``apply_in_any_order``. Otherwise
    they only order the changes among themselves: known keys keep their frozen values and take the last updated ones.
    Only the state's columns are read, so a caller that needs few selects them first.
    """
    places = [c for c in ("first_seen", "last_seen") if c in state.columns]
    updated = [c for c in state.columns if c in update_cols]
    frozen = [c for c in state.columns if c not in (*updated, *places, key, "extracted_at")]

    def picked(source: str, columns: list[str]) -> Column:
        return F.struct(F.lit(True).alias("_"), *[F.col(f"{source}.{c}").alias(c) for c in columns])

    folded = changes.groupBy(key).agg(
        F.min_by(picked("_first", frozen), "_first_key").alias("_first"), F.min("_first_key").alias("_first_key"),
        F.max_by(picked("_last", updated), "_last_key").alias("_last"), F.max("_last_key").alias("_last_key"),
        F.max("_loaded").alias("_loaded"))
    seen = state if places else state.select("*", *[F.lit(None).cast(changes.schema["_first_key"].dataType).alias(c)
                                                   for c in ("first_seen", "last_seen")])
    return apply_in_any_order(seen, folded, key, update_cols, F.col("_loaded.at")).select(state.columns)


def next_ids(prior: DataFrame, id_col: str = "id") -> int:
    """The largest existing surrogate id (0 for an empty table); one scalar reaches the driver."""
    value = prior.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def document_offsets(docs: DataFrame, order: list[str], count_col: str) -> DataFrame:
    """Running row offsets per document in apply order.

    Documents are cut into ranges of that order, and each range adds up its own
    documents. Only the totals of the ranges, one row each, are added up in a
    single task.
    """
    ranged = materialize(docs.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(F.sum(count_col).alias("_total"))
    starts = totals.select("_range", F.sum("_total").over(earlier).alias("_start"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce("_start", F.lit(0)) + F.coalesce(F.sum(count_col).over(within), F.lit(0))
    return ranged.join(starts, "_range").withColumn("_offset", offset.cast("long")).drop("_range", "_start")


def replace_slices(state: DataFrame, entries: DataFrame, slice_docs: DataFrame, loaded_at,
                   first_id: int, slice_keys: tuple[str, ...] = ("competition_code", "season_id")) -> DataFrame:
    """Replace each delivered slice with its newest document's entries.

    ``slice_docs`` has one row per document with a non-empty list, carrying
    ``file_path``, the slice keys, ``_seq`` (apply order) and ``_offset``
    (rows before it among kept documents is computed here). ``entries`` carries
    ``file_path``, ``_index`` (0-based row index within its document) and the
    state's columns except ``id`` and ``extracted_at``.

    Documents apply in ``_seq`` order: each deletes the state rows of its slice
    and inserts its entries. A NULL key equals nothing, so such documents delete
    nothing and every one of them is appended. Only the newest document of a
    keyed slice survives, and a keyed slice present in the batch loses its
    state rows.
    """
    keyed = F.lit(True)
    for k in slice_keys:
        keyed = keyed & F.col(k).isNotNull()
    newest = Window.partitionBy(*slice_keys).orderBy(F.desc("_seq"))
    kept_docs = (slice_docs.withColumn("_rank", F.when(keyed, F.row_number().over(newest)).otherwise(F.lit(1)))
                 .where(F.col("_rank") == 1).drop("_rank"))
    kept_docs = document_offsets(kept_docs, ["_seq"], "_rows")
    kept_docs = materialize(kept_docs)

    replaced = kept_docs.where(keyed).select(*slice_keys).distinct()
    cond = [state[k] == replaced[k] for k in slice_keys]
    remaining = state.join(replaced, cond, "left_anti")

    doc_ids = kept_docs.select("file_path", "_offset")
    inserted = entries.join(doc_ids, "file_path")
    stamp = loaded_at_literal(loaded_at)
    new_rows = inserted.select(*[
        (F.lit(first_id) + F.col("_offset") + F.col("_index")).alias(c) if c == "id"
        else stamp.alias(c) if c == "extracted_at" else F.col(c).cast(state.schema[c].dataType).alias(c)
        for c in state.columns])
    return remaining.unionByName(new_rows)
