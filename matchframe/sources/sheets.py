"""Raw sheets from CSV exports, read as declared all-text tables.

Every field is read as text (no inference); the header line is skipped and
columns are taken by position under the declared names. One spare trailing
column catches lines with more fields than the header: such lines keep their
first fields and get ``overflow`` set, so later steps can quarantine them.
Short lines are padded with nulls. ``line_no`` is a source-order key,
increasing down each file and across files in path order: the bytes of the files
before, the split's byte offset and the row's place in its split. So no global
numbering pass runs in one task, and the keys stay below the sheets' size in bytes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from matchframe.schemas import RAW_SHEETS
from matchframe.sources.tables import job_root, write_table


def read_sheet_csv(spark: SparkSession, path: str, columns: Sequence[str], *, header: bool = True,
                   null_tokens: Sequence[str] = (), multi_line: bool = False) -> DataFrame:
    """Read CSV sheets at ``path`` with the given column names, all as text.

    ``null_tokens`` lists extra spellings that mean a blank field (besides the
    empty field); they become null at read time. With ``multi_line`` a quoted field
    may hold line breaks; each file is then read by one task, so keep files small."""
    names = list(columns)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names]
                          + [T.StructField("_spill", T.StringType())])
    raw = (spark.read.schema(schema)
           .option("header", header).option("mode", "PERMISSIVE").option("escape", '"')
           .option("enforceSchema", True).option("multiLine", multi_line).option("encoding", "UTF-8")
           .csv(path)
           .select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_mono")))
    splits = raw.groupBy("_file", "_size", "_block").agg(F.min("_mono").alias("_first"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = splits.select("_file", "_size").distinct().select("_file", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base"))
    starts = splits.join(files, "_file").select("_file", "_block", "_first", "_base")
    keyed = raw.join(F.broadcast(starts), ["_file", "_block"])
    line_no = F.col("_base") + F.col("_block") + (F.col("_mono") - F.col("_first"))
    cols = [F.when(F.col(n).isin(*null_tokens), F.lit(None).cast("string")).otherwise(F.col(n)).alias(n)
            if null_tokens else F.col(n) for n in names]
    return keyed.select(line_no.alias("line_no"), *cols, F.col("_spill").alias("overflow"))


def read_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The records of the CSV files at ``path``, by the names in their header line:
    ``record_no``, the columns as text, and ``overflow``, the whole record where it has too many fields.

    Records are numbered from 1 without gaps, file by file in order of their names, so
    it doesn't matter how a sheet is split. A blank field is null, all other text stays as it is,
    line breaks inside quotes included; so a file is read by one task, and large exports should
    come in several. Blanks around header names don't count; a record that is too short is filled up with nulls."""
    reader = (spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("encoding", "UTF-8")
              .option("columnPruning", False).option("enforceSchema", True))
    header = [c.strip() for c in reader.csv(path).columns]
    if missing := [c for c in columns if c not in header]:
        raise ValueError(f"the sheet at {path} has no column {', '.join(missing)}")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*header, "__record"]])
    raw = reader.schema(schema).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "__record").csv(path).select(
        "*", F.col("_metadata.file_path").alias("__file"), F.monotonically_increasing_id().alias("__at"))
    files = raw.groupBy("__file").agg(F.min("__at").alias("__first"), F.count("*").alias("__n"))
    before = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("__file", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    # Only records with too few or too many fields are kept whole; commas inside quotes divide nothing.
    plain = F.regexp_replace("__record", '"[^"]*"', "")
    too_long = F.length(plain) - F.length(F.replace(plain, F.lit(","), F.lit(""))) >= len(header)
    # A row for each file: broadcast, since a shuffle by file would bring all records of a file to one task.
    return raw.join(F.broadcast(starts), "__file").select(
        (F.col("__start") + F.col("__at") - F.col("__first") + 1).alias("record_no"),
        *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns], F.when(too_long, F.col("__record")).alias("overflow"))


def import_sheets(spark: SparkSession, paths: Mapping[str, str], out: str | None = None) -> DataFrame:
    """Read exported CSV sheets (``paths`` by sheet name) and write each as the raw table
    that the full load takes, under ``out``. Over-long records stay there for the load to
    quarantine where the sheet has a column for them. Returns the others: ``sheet, record_no, fields``."""
    root, records = job_root(spark, "import_sheets", out), []
    for sheet, path in paths.items():
        names = RAW_SHEETS[sheet].fieldNames()
        fields = [c for c in names if c not in ("line_no", "overflow")]
        read = read_records(spark, path, fields).withColumnRenamed("record_no", "line_no")
        table = write_table(read.select(*names) if "overflow" in names else read.filter("overflow is null").select(*names), f"{root}/{sheet}.parquet")
        kept = table.filter("overflow is null") if "overflow" in names else table
        records.append(kept.select(F.lit(sheet).alias("sheet"), F.col("line_no").alias("record_no"), F.array(*fields).alias("fields")))
    return reduce(DataFrame.unionByName, records)
