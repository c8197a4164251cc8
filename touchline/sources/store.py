"""Raw tables that outlive the process: one folder, found again by its path alone.

Every table is kept in parts by a hash of its key. A load writes new folders for the parts it changes and then a
manifest that names the folders of every part. Of matches and teams it writes only the rows it changes, beside those that
are there; readers merge them, and once the changes outweigh the table they are merged for good. So a load costs what its
documents hold, not what the tables hold. Writing the manifest is the one step that switches all tables at once:
whoever opens the store reads the newest manifest, and a load that dies earlier leaves only folders nobody names.

    <root>/manifests/<version>/   one JSON file with a line per folder, as in MANIFEST
    <root>/loads/<label>/<table>/part=<n>/   rows, in Parquet
    <root>/loads/<label>/<table>.changes/part=<n>/   rows to merge into them

One writer at a time; readers need no lock, since folders are never changed or removed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline import schemas
from touchline.operators import merge
from touchline.sources import tables

#: Parts of each table in a new store.
PARTS = 16
#: The columns that decide in which part a row lies. The load log has none: each load adds a folder.
PART_KEYS = {"match_records": ["id"], "team_records": ["id"], "standing_records": ["competition_code", "season_id"],
             "scorer_records": ["competition_code", "season_id"], "streamed_matches": ["id"]}
#: The columns that later documents update, in tables whose changes are kept beside them.
UPDATED = {"match_records": schemas.MATCH_UPDATE_COLS, "team_records": schemas.TEAM_UPDATE_COLS,
           "streamed_matches": schemas.MATCH_UPDATE_COLS}
#: Changes are merged for good once they have more than so many times the rows of their table.
MOST_CHANGES = 2
MANIFEST = "version long, parts int, batch long, table_name string, part int, folder string"


@dataclass(frozen=True)
class Version:
    """A state of all tables: for each one the folders of its parts, relative to the store.

    ``batch`` is the last micro-batch in it, where a stream writes the store.
    """

    root: str
    number: int
    parts: int
    folders: frozenset[tuple[str, int, str]] = frozenset()
    batch: int = -1

    def part(self, name: str) -> Column:
        """The part of a row with the key columns of table ``name``."""
        return F.pmod(F.xxhash64(*PART_KEYS[name]), F.lit(self.parts)).cast("int")

    def paths(self, name: str, changes: bool, parts: set[int] | None = None) -> list[str]:
        """The folders with a table's rows, or with the changes to merge into them."""
        return [f"{self.root}/{folder}" for table, part, folder in sorted(self.folders)
                if table == name and (parts is None or part in parts) and (f"/{name}.changes/" in folder) == changes]

    def read(self, spark: SparkSession, name: str, parts: set[int] | None = None, columns: list[str] | None = None) -> DataFrame:
        """The rows of a table, or only those of some parts; only the named columns are read, the key among them."""
        columns = columns or schemas.TABLES[name].names
        found, changes = self.paths(name, False, parts), self.paths(name, True, parts)
        rows = spark.read.schema(schemas.TABLES[name]).parquet(*found) if found else tables.empty_table(spark, name)
        if not changes:
            return rows.select(columns)
        changed = spark.read.schema(changes_schema(name)).parquet(*changes)
        return merge.apply_changes(rows.select(columns), changed, PART_KEYS[name][0], UPDATED[name])

    def with_changes(self, folded: DataFrame, name: str, loaded_at, label: str) -> "Version":
        """Writes a folded batch beside the table's rows."""
        folder = f"loads/{label}/{name}.changes"
        if "first_seen" not in schemas.TABLES[name].names:
            number = F.struct(F.lit(self.number + 1).cast("long").alias("number"))
            folded = folded.withColumn("_first_key", number).withColumn("_last_key", number)
        changes = merge.changes_of(folded, PART_KEYS[name][0], self.number + 1, loaded_at)
        changes.withColumn("part", self.part(name)).write.partitionBy("part").parquet(f"{self.root}/{folder}")
        return replace(self, folders=self.folders | self.written(folded.sparkSession, name, folder, changes.schema))

    def merged(self, spark: SparkSession, name: str, label: str, most: int = MOST_CHANGES) -> "Version":
        """Merges a table's changes for good if they have more than ``most`` times its rows."""
        found, changes = self.paths(name, False), self.paths(name, True)
        if not changes or spark.read.schema(changes_schema(name)).parquet(*changes).count() <= most * (
                spark.read.schema(schemas.TABLES[name]).parquet(*found).count() if found else 0):
            return self
        return self.with_parts(name, set(range(self.parts)), self.read(spark, name), f"{label}-merged")

    def written(self, spark: SparkSession, name: str, folder: str, schema: T.StructType) -> frozenset[tuple[str, int, str]]:
        """The parts that a write has left below ``folder``."""
        schema = T.StructType([*schema.fields, T.StructField("part", T.IntegerType())])
        parts = spark.read.schema(schema).parquet(f"{self.root}/{folder}").select("part").distinct().collect()
        return frozenset((name, r.part, f"{folder}/part={r.part}") for r in parts)

    def with_parts(self, name: str, parts: set[int], rows: DataFrame, label: str) -> "Version":
        """Writes ``rows`` as the new content of these parts; the folders of all other parts stay as they are."""
        folder = f"loads/{label}/{name}"
        rows.withColumn("part", self.part(name)).write.partitionBy("part").parquet(f"{self.root}/{folder}")
        kept = {f for f in self.folders if f[0] != name or f[1] not in parts}
        return replace(self, folders=kept | self.written(rows.sparkSession, name, folder, schemas.TABLES[name]))

    def with_log(self, rows: DataFrame, label: str) -> "Version":
        """Adds rows to the load log; earlier ones are never rewritten."""
        folder = f"loads/{label}/load_audit"
        rows.write.parquet(f"{self.root}/{folder}")
        return replace(self, folders=self.folders | {("load_audit", 0, folder)})

    def commit(self, spark: SparkSession) -> "Version":
        """Makes this the store's newest state. Its manifest is a single file, so readers see all of it or nothing."""
        done = replace(self, number=self.number + 1)
        # A store without any row still has a line, which names no table.
        rows = [(done.number, done.parts, done.batch, *folder) for folder in sorted(done.folders) or [("", 0, "")]]
        spark.createDataFrame(rows, MANIFEST).coalesce(1).write.json(f"{self.root}/manifests/{done.number}")
        return done


def changes_schema(name: str) -> T.StructType:
    """The columns of a table's changes; see ``merge.changes_of``."""
    table, key, updated = schemas.TABLES[name], PART_KEYS[name][0], UPDATED[name]
    place = schemas.OBSERVED if name == "streamed_matches" else schemas.LOADED
    frozen = [f for f in table.fields if f.name not in (key, *updated, "extracted_at", "first_seen", "last_seen")]
    return T.StructType([
        table[key], T.StructField("_first", T.StructType(frozen)), T.StructField("_first_key", place),
        T.StructField("_last", T.StructType([table[c] for c in updated])), T.StructField("_last_key", place),
        T.StructField("_loaded", T.StructType([T.StructField("number", T.LongType()), T.StructField("at", T.TimestampNTZType())]))])


def new_label(name: str) -> str:
    """A folder name that no other attempt at the same load uses."""
    return f"{name}-{uuid.uuid4().hex[:12]}"


def newest(spark: SparkSession, root: str) -> Version | None:
    """The state that the last completed load left, or None where there is no store."""
    root = root.rstrip("/")
    try:
        files = spark.read.schema(MANIFEST).option("recursiveFileLookup", True).json(f"{root}/manifests").inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if not files:
        return None
    # Only names are listed; of the manifests just the newest is read.
    last = max(int(file.split("/")[-2]) for file in files)
    rows = spark.read.schema(MANIFEST).json(f"{root}/manifests/{last}").collect()
    return Version(root, last, rows[0].parts, frozenset((r.table_name, r.part, r.folder) for r in rows), rows[0].batch)


def create(spark: SparkSession, root: str, given: dict[str, DataFrame], parts: int = PARTS) -> Version:
    """Stores the given raw tables, by storage name, below ``root``, which must not hold a store yet."""
    if newest(spark, root) is not None:
        raise ValueError(f"{root} already holds raw tables")
    version, label = Version(root.rstrip("/"), 0, parts), new_label("given")
    for name, rows in given.items():
        version = version.with_log(rows, label) if name == "load_audit" else version.with_parts(name, set(), rows, label)
    return version.commit(spark)
