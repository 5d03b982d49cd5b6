"""Writing tables: single tables, versioned snapshots published by manifest, and
JSON exports of reports.

Parquet has no multi-table transaction, so a snapshot is written as a new
folder of tables and becomes current only when one manifest row naming it is
appended last. A run that stops part-way leaves the previous snapshot current;
readers never see a half-written set. Assumes one writer per root.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from matchframe.session import scratch_root
from matchframe.sources.catalog import Catalog

MANIFEST = T.StructType([
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("linked", T.MapType(T.StringType(), T.StringType())),
])


# How stored tables are laid out: matches are partitioned by edition (so edition
# and year filters prune files, also dynamically through the editions join),
# and facts are sorted by key within files so Parquet statistics skip row groups
# on id lookups. Each task sorts only its own rows.
STORED_LAYOUT: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "matches": (("tournament_id",), ("match_id",)),
    "match_events": ((), ("match_id", "event_id")),
    "players": ((), ("player_id",)),
    "player_stats": ((), ("player_id", "tournament_id")),
}


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing what is there) and return the
    written table read back, so later steps start from stored data, not lineage."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read
    if not partition_by:
        reader = reader.schema(df.schema)
    return reader.parquet(path)


def job_root(spark: SparkSession, job: str, out: str | None = None) -> str:
    """Output folder of a job: ``out`` when given, else under the shared folder."""
    return (out or f"{scratch_root(spark)}/{job}").rstrip("/")


class Snapshot:
    """A new, unpublished set of tables under ``<root>/snapshots/<id>/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        self.snapshot_id = f"{stamp}-{uuid.uuid4().hex[:8]}"
        self.folder = f"{self.root}/snapshots/{self.snapshot_id}"
        self.written: dict[str, DataFrame] = {}
        self.linked: dict[str, str] = {}

    def write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        self.written[name] = write_table(df, f"{self.folder}/{name}.parquet", partition_by)
        return self.written[name]

    def write_stored(self, name: str, df: DataFrame) -> DataFrame:
        """Write a stored table with its layout, read back with its declared schema."""
        partition_by, sort_by = STORED_LAYOUT.get(name, ((), ()))
        if partition_by:  # one file a value, or a few for a large one, not one from every task
            df = df.hint("rebalance", *partition_by)
        if partition_by or sort_by:
            df = df.sortWithinPartitions(*partition_by, *sort_by)
        self.write(name, df, partition_by)
        self.written[name] = Catalog(self.spark, self.folder).table(name)
        return self.written[name]

    def keep(self, name: str, source: Catalog) -> None:
        """Carry an unchanged table into the snapshot: linked by path when the
        source has it stored, written only when it exists solely in memory."""
        if source.is_stored(name):
            self.linked[name] = source.path(name)
        else:
            self.write(name, source.table(name))

    def publish(self) -> Catalog:
        """Make this snapshot current by appending its manifest row."""
        row = [(self.snapshot_id, datetime.now(timezone.utc), sorted(self.written), dict(self.linked))]
        self.spark.createDataFrame(row, MANIFEST).coalesce(1).write.mode("append").json(
            f"{self.root}/_manifest")
        return _snapshot_catalog(self.spark, self.folder, self.linked)


def current_snapshot(spark: SparkSession, root: str) -> Catalog | None:
    """The most recently published snapshot under ``root``, if any."""
    root = root.rstrip("/")
    try:
        manifest = spark.read.schema(MANIFEST).json(f"{root}/_manifest")
        latest = manifest.orderBy(F.col("snapshot_id").desc()).select("snapshot_id", "linked").first()
    except AnalysisException:
        return None
    if latest is None:
        return None
    return _snapshot_catalog(spark, f"{root}/snapshots/{latest[0]}", latest[1] or {})


def _snapshot_catalog(spark: SparkSession, folder: str, linked: dict[str, str]) -> Catalog:
    frames = {name: Catalog(spark, path.rsplit("/", 1)[0]).table(name) for name, path in linked.items()}
    return Catalog(spark, folder, frames, linked)


def export_json(df: DataFrame, path: str) -> None:
    """Write a report as JSON records, nulls kept as explicit nulls."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def register_views(spark: SparkSession, views: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL by name, as temporary views."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
