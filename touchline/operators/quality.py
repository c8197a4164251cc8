"""Declarative column checks: unique, not null and accepted values.

Each check returns a DataFrame of violations, so a suite is a union of
DataFrames and one action evaluates it. Grouping checks aggregate map-side
before the shuffle, so a value that repeats a billion times still costs one
partial count per task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str  # unique, not_null, accepted_values
    values: tuple[str, ...] = ()


def duplicated_values(df: DataFrame, model: str, column: str) -> DataFrame:
    """One row per non-NULL value occurring in more than one row."""
    c = F.col(column)
    return (df.where(c.isNotNull()).groupBy(c.alias("_value")).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    F.col("_value").cast("string").alias("value"), "occurrences"))


def null_counts(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """One row per column with its number of NULL rows, all in a single pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(f"_n{i}") for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                              F.col(f"_n{i}").alias("null_rows")) for i, c in enumerate(columns)])
    return agg.select(F.inline(rows))


def unexpected_values(df: DataFrame, model: str, column: str, accepted: list[str]) -> DataFrame:
    """One row per distinct non-NULL value outside ``accepted``, compared exactly."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(*accepted))
            .groupBy(c.alias("_value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    F.col("_value").cast("string").alias("value"), "rows"))


def _suspects(check: Check) -> Column:
    """The value that a row adds to a check's findings; NULL for a row without one."""
    c = F.col(check.column)
    adds = {"unique": c.isNotNull(), "not_null": c.isNull(), "accepted_values": c.isNotNull() & ~c.isin(*check.values)}
    return F.when(adds[check.kind], F.struct(
        F.lit(check.model).alias("model"), F.lit(check.column).alias("column_name"),
        F.lit(check.kind).alias("check_name"), c.cast("string").alias("value")))


def check_failures(models: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """One row per check: model, column, check name, failures and a pass flag.

    Every model is read once for all of its checks, and one aggregation counts
    the findings of all models. A check that finds nothing still has its row.
    """
    by_model: dict[str, list[Check]] = {}
    for check in checks:
        by_model.setdefault(check.model, []).append(check)
    found = [models[name].select(F.inline(F.array_compact(F.array(*map(_suspects, own))))) for name, own in by_model.items()]
    key = ["model", "column_name", "check_name"]
    counted = reduce(DataFrame.union, found).groupBy(*key, "value").agg(F.count(F.lit(1)).alias("rows"))
    kind = F.col("check_name")
    failing = F.when(kind == "not_null", F.col("rows")).when((kind == "unique") & (F.col("rows") == 1), 0).otherwise(1)
    totals = counted.groupBy(*key).agg(F.sum(failing).alias("failures"))
    names = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(key, (c.model, c.column, c.kind))]) for c in checks])
    listed = totals.sparkSession.range(1).select(F.inline(names))
    return listed.join(totals, key, "left").select(
        *key, F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
        (F.coalesce("failures", F.lit(0)) == 0).alias("passed"))


class DataQualityError(RuntimeError):
    """Raised when a check suite reports failures; ``results`` holds all its rows."""

    def __init__(self, failed: list[tuple], results: DataFrame):
        self.failed = failed
        self.results = results
        names = ", ".join(f"{m}.{c} {k}={n}" for m, c, k, n in failed)
        super().__init__(f"{len(failed)} data tests failed: {names}")


def raise_on_failures(results: DataFrame) -> None:
    """Raise ``DataQualityError`` if any check row did not pass (collects failed rows only)."""
    failed = [tuple(r) for r in results.where(~F.col("passed"))
              .select("model", "column_name", "check_name", "failures").collect()]
    if failed:
        raise DataQualityError(failed, results)
