"""Named tables, read from a folder of Parquet files or supplied as DataFrames.

Every job takes a *source*: either a folder path holding ``<name>.parquet`` for
each table, or a :class:`Catalog` (which may also carry DataFrames built in
memory, such as a freshly loaded snapshot or rows made by a test).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from matchframe.schemas import ALL_TABLES


class Catalog:
    """Lazily opened tables by name, with declared schemas."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, paths: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._paths: dict[str, str] = dict(paths or {})
        self._supplied = set(self._frames) - set(self._paths)

    def path(self, name: str) -> str:
        if name in self._paths:
            return self._paths[name]
        if self.root is None:
            raise KeyError(f"table {name!r} was not supplied and the catalog has no folder")
        return f"{self.root}/{name}.parquet"

    def is_stored(self, name: str) -> bool:
        """Whether the table is read from storage (not supplied in memory)."""
        return name not in self._supplied and (self.root is not None or name in self._paths)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            reader = self.spark.read
            schema = ALL_TABLES.get(name)
            if schema is not None:
                reader = reader.schema(schema)
            df = reader.parquet(self.path(name))
            if schema is not None:
                # Partition columns come last when read; keep the declared order.
                df = df.select(*schema.fieldNames())
            self._frames[name] = df
        return self._frames[name]

    def as_stored(self, name: str) -> DataFrame:
        """The table with the columns it really has, whatever its schema declares."""
        return self.spark.read.parquet(self.path(name)) if self.is_stored(name) else self._frames[name]

    __getitem__ = table

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def with_tables(self, **frames: DataFrame) -> "Catalog":
        """A catalog that sees ``frames`` in place of the tables of those names."""
        merged = dict(self._frames)
        merged.update(frames)
        paths = {k: v for k, v in self._paths.items() if k not in frames}
        return Catalog(self.spark, self.root, merged, paths)


def catalog(spark: SparkSession, source: "str | Catalog") -> Catalog:
    """Wrap a folder path as a catalog; pass a catalog through unchanged."""
    if isinstance(source, Catalog):
        return source
    return Catalog(spark, source)
