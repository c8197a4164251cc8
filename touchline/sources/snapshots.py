"""The landing store: one stored document per competition, folder date and endpoint.

Documents are kept as Parquet partitioned by ``competition_code``,
``extraction_date`` and ``endpoint``. Writing uses dynamic partition
overwrite, so landing a document replaces only its own folder: a same-day
rewrite wins and every other date and endpoint stays. Bodies are stored as
given, byte for byte, malformed ones included.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.session import work_dir
from touchline.sources import tables

PARTITIONS = ["competition_code", "extraction_date", "endpoint"]


def folder_date(fetched_at: str = "fetched_at"):
    """The UTC calendar day that keys a snapshot folder: the date part of the fetch time.

    Fetch times are stored as UTC wall-clock TIMESTAMP_NTZ, so taking the date
    needs no time-zone conversion.
    """
    return F.to_date(F.col(fetched_at))


def newest_per_folder(documents: DataFrame) -> DataFrame:
    """The document each folder keeps when documents are written in landing order.

    Only file metadata is grouped; the bodies stay where they are and are
    matched to the winning paths by a join. With one document per folder,
    each written folder holds exactly one file without shuffling any body.
    """
    winners = (documents.groupBy(*PARTITIONS)
               .agg(F.max_by("file_path", F.struct("landed_at", "file_path")).alias("file_path"))
               .select("file_path"))
    return documents.join(winners, "file_path", "left_semi")


def land_documents(documents: DataFrame, root: str) -> None:
    """Store documents below ``root``; each written folder is replaced, others are kept.

    Documents without a folder date take the UTC day of their fetch time.
    """
    if "extraction_date" not in documents.columns:
        documents = documents.withColumn("extraction_date", folder_date())
    (newest_per_folder(documents).select(schemas.SNAPSHOT_FILES.names)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(root))


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document as loads take it, competition and date taken from its folder."""
    return spark.read.schema(schemas.SNAPSHOT_FILES).parquet(root).select(schemas.SNAPSHOT_FILES.names)


def read_json_files(spark: SparkSession, root: str) -> DataFrame:
    """Documents stored as ``<root>/<competition>/<date>/<endpoint>.json``, as loads take them.

    Competition, date and endpoint come from the path, and both times are when
    the file was last written. Files elsewhere below ``root`` are left out. A missing folder has no documents.
    """
    try:
        files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").text(root, wholetext=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return tables.empty_table(spark, "snapshot_files")
    parts = F.slice(F.split("_metadata.file_path", "/"), -3, 3)
    written = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    named = files.select(
        F.array_join(parts, "/").alias("file_path"), parts[0].alias("competition_code"),
        parts[1].try_cast("date").alias("extraction_date"), F.regexp_replace(parts[2], r"\.json$", "").alias("endpoint"),
        written.alias("fetched_at"), written.alias("landed_at"), F.col("value").alias("body"))
    return named.where(F.col("extraction_date").isNotNull() & F.col("endpoint").isin(*schemas.ENDPOINTS))


def write_json_files(documents: DataFrame, root: str) -> int:
    """Writes each document unchanged to ``<root>/<competition>/<date>/<endpoint>.json`` and returns how many there are.

    Where documents share a path the one that landed last stays. Tasks write the files themselves, under a name of their
    own until a file is complete, so a task that is run again does no harm.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for code, day, endpoint, body in zip(*(c.to_pylist() for c in batch.columns)):
                folder = f"{base}/{code}/{day}"
                target.create_dir(folder)
                unfinished = f"{folder}/_{endpoint}-{uuid.uuid4().hex}"
                with target.open_output_stream(unfinished) as file:
                    file.write(body)
                target.move(unfinished, f"{folder}/{endpoint}.json")
            yield pa.record_batch([pa.array([batch.num_rows])], ["files"])

    rows = newest_per_folder(documents).select(*PARTITIONS, F.col("body").cast("binary"))
    return rows.mapInArrow(write, "files long").agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]


def run_snapshot_write(spark: SparkSession, root: str) -> DataFrame:
    """Land every document of the landed-documents table in a fresh store and read it back."""
    store = f"{work_dir(spark, 'landing-store')}/documents"
    land_documents(tables.snapshot_files(spark, root), store)
    return read_landed(spark, store).select(*PARTITIONS, "body")
