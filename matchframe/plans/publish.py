"""Publishing reports: JSON exports for charts, and named SQL views."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from matchframe.plans import reports
from matchframe.sources.catalog import catalog
from matchframe.sources.tables import export_json, job_root, register_views


def publish_reports(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Write the chart reports as JSON and offer the standard reports as SQL views.

    Each run writes to a new folder under ``out``, with one file of records per
    report in the chart's order. A chart has a record per edition or a fixed number
    of leaders, so one file holds it. Returns every record as read back from the
    files, with its report and its position from 1.

    The views are ``vw_top_scorers``, ``vw_goals_per_tournament``,
    ``vw_country_wins`` and ``vw_matches``.
    """
    t = catalog(spark, source)
    register_views(spark, {
        "vw_top_scorers": reports.top_scorers(spark, t),
        "vw_goals_per_tournament": reports.goals_trend(spark, t),
        "vw_country_wins": reports.title_counts(spark, t),
        "vw_matches": reports.match_details(spark, t),
    })
    charts = {
        "goals_trend": (reports.goals_trend_of(t), ["year", "tournament_id"], ["year", "avg_goals_per_match"]),
        "top_scorers": (reports.top_scorers_top15(spark, t), ["rank"], ["player", "country", "total_goals"]),
        "winners": (reports.title_leaders(spark, t, k=12), ["rank"], ["country", "titles"]),
        "attendance": (reports.attendance_by_edition_of(t), ["year", "tournament_id"], ["year", "total_attendance"]),
    }
    folder = f"{job_root(spark, 'published_reports', out)}/{uuid.uuid4().hex}"
    for name, (report, order, fields) in charts.items():
        export_json(report.repartition(1).sortWithinPartitions(*order).select(*fields), f"{folder}/{name}")
    return reduce(DataFrame.unionByName, [_records(spark, f"{folder}/{name}", name) for name in charts])


def _records(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The records of one export in the order of its file."""
    lines = spark.read.text(path, wholetext=True).select(F.posexplode(F.split("value", "\n")).alias("pos", "record"))
    return lines.filter("record <> ''").select(F.lit(name).alias("report"), (F.col("pos") + 1).alias("position"), "record")
