"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from matchframe.session import scratch_root
from matchframe.sources.tables import write_table

#: A word is a run of characters other than the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
BLANK = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back: several later
    steps start from stored rows, and a lost executor costs only its own tasks."""
    return write_table(df, new_folder(df.sparkSession, name))


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder that no other run uses, under the shared folder."""
    return f"{scratch_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use``
    mentions it (also inside lambdas, where a plain column is computed per element)."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text; none for a null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def count_chars(text: Column, pattern: str) -> Column:
    """Code points of ``text`` that lie in matches of ``pattern``; 0 for a null."""
    return F.coalesce(F.length(text) - F.length(F.regexp_replace(text, pattern, "")), F.lit(0)).cast("long")
