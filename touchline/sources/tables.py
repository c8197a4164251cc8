"""Reading and creating the raw tables below a storage root.

A table named ``match_records`` lives at ``<root>/match_records.parquet`` (a
Parquet file or folder). Reads always pass the declared schema, so a scan
never infers types and column pruning reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from touchline import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def matches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "match_records")


def teams(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "team_records")


def standings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "standing_records")


def scorers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scorer_records")


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_audit")


def snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_files")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.TABLES[name])


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a readable Parquet table exists at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def init_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create each of the five raw tables that is absent as an empty typed table.

    Existing tables are never written. Returns one row per table with whether
    it existed before and its row count afterwards.
    """
    rows = []
    for logical, stored in schemas.RAW_TABLE_NAMES.items():
        path = table_path(root, stored)
        existed = table_exists(spark, path)
        if not existed:
            empty_table(spark, stored).write.mode("errorifexists").parquet(path)
        counted = (read_table(spark, root, stored).agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(logical).alias("table_name"), F.lit(existed).alias("existed"),
                           "row_count"))
        rows.append(counted)
    out = rows[0]
    for frame in rows[1:]:
        out = out.unionByName(frame)
    return out
