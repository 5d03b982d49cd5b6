"""CSV sheets: all-text reading, over-long and short lines, order, exports and views."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from matchframe.sources.sheets import read_records, read_sheet_csv
from matchframe.sources.tables import export_json, register_views


def test_read_sheet_csv(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up export lines: a quoted name with a comma and a quote, a short line,
    # an over-long line, and a digit-grouped number that must stay text.
    text = ('Year,Country,Winner\n'
            '1930,"Uru, ""guay""",Uruguay\n'
            '1934,Italy\n'
            '1938,France,Italy,extra,more\n'
            '1950,Brazil,"1.045.246"\n')
    with open(os.path.join(folder, "editions.csv"), "w") as f:
        f.write(text)
    df = read_sheet_csv(spark, folder, ["year", "country", "winner"], null_tokens=("NA",))
    rows = df.orderBy("line_no").collect()
    assert [r.year for r in rows] == ["1930", "1934", "1938", "1950"]
    assert rows[0].country == 'Uru, "guay"'
    assert rows[1].winner is None and rows[1].overflow is None
    assert rows[2].overflow is not None and rows[2].winner == "Italy"
    assert rows[3].winner == "1.045.246"
    assert dict(df.dtypes)["year"] == "string"
    assert df.select("line_no").distinct().count() == 4


def test_sheets_in_many_files_and_quoted_line_breaks(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in range(12):  # the same file name in every folder
        os.makedirs(os.path.join(folder, f"part={i:02d}"))
        with open(os.path.join(folder, f"part={i:02d}", "sheet.csv"), "w") as f:
            f.write(f'Name,Note\na{i},"two\nlines"\nb{i},x\n')
    df = read_sheet_csv(spark, os.path.join(folder, "*", "*.csv"), ["name", "note"], multi_line=True)
    rows = df.orderBy("line_no").collect()
    assert [r.name for r in rows] == [f"{c}{i}" for i in range(12) for c in "ab"]
    assert {r.note for r in rows} == {"two\nlines", "x"}
    assert len({r.line_no for r in rows}) == 24 and rows[-1].line_no < 1 << 20


def test_export_json_keeps_nulls(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "report")
    df = spark.createDataFrame([(1, None)], "id int, name string")
    export_json(df, out)
    lines = [json.loads(line) for p in os.listdir(out) if p.endswith(".json")
             for line in open(os.path.join(out, p)) if line.strip()]
    assert lines == [{"id": 1, "name": None}]


def test_register_views(spark, sf001):
    from matchframe.plans import reports
    register_views(spark, {"recent": reports.recent_matches(spark, sf001)})
    assert spark.sql("SELECT count(*) AS n FROM recent").first().n == 8
    assert spark.table("recent").filter(F.col("year") > 0).count() == 8


def test_records_are_not_shuffled_by_file(spark, tmp_path):
    """Whatever Spark takes for a small table, numbering the records never brings a file to one task."""
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for table in (read_records(spark, str(tmp_path), ["x", "y"]), read_sheet_csv(spark, str(tmp_path), ["x", "y"])):
            plan = table._jdf.queryExecution().executedPlan().toString()
            assert plan.index("BroadcastHashJoin") < plan.index("Exchange"), plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
