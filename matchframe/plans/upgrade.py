"""Bring tables that were written before some columns existed up to today's.

The schema declares what stands for a missing column. Reports already read older
tables that way; the upgrade writes the columns down, so that other readers see them too.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from matchframe.schemas import DEFAULTS, REQUIRED, STORED_ORDER, STORED_TABLES
from matchframe.sources.catalog import catalog
from matchframe.sources.tables import Snapshot, job_root


def upgrade_snapshot(spark: SparkSession, source, out: str | None = None, at: datetime | None = None) -> DataFrame:
    """Write all stored tables with all their columns and publish them together.

    A missing column gets its declared default in every row, ``created_at`` the time
    of the upgrade (``at``, by default now), any other null. Stored columns stay as
    they are, nulls too. A table without a required column is refused before anything
    is written. Returns one row for each column: where its values come from
    ('stored', 'default' or 'null') and the rows with a value in it."""
    t = catalog(spark, source)
    held = {name: t.as_stored(name) for name in STORED_ORDER}
    lacking = [f"{name}.{c}" for name, df in held.items() for c in REQUIRED[name] if c not in df.columns]
    if lacking:
        raise ValueError(f"nothing can stand for the missing columns {', '.join(lacking)}")
    defaults = {c: F.expr(value) for c, value in DEFAULTS.items()} | {"created_at": F.lit(at or datetime.now(timezone.utc))}
    snap = Snapshot(spark, job_root(spark, "upgrade_snapshot", out))
    report = []
    for name, df in held.items():
        columns, origins = [], []
        for field in STORED_TABLES[name]:
            stored = field.name in df.columns
            value = F.col(field.name) if stored else defaults.get(field.name, F.lit(None))
            columns.append(value.cast(field.dataType).alias(field.name))
            origins.append("stored" if stored else "default" if field.name in defaults else "null")
        written = snap.write_stored(name, df.select(*columns))
        filled = written.agg(*[F.count(c).alias(c) for c in written.columns])
        report.append(filled.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(origin).alias("source"), F.col(c).alias("filled"))
            for c, origin in zip(written.columns, origins)])).alias("r")).select("r.*"))
    snap.publish()
    return reduce(DataFrame.unionByName, report)
