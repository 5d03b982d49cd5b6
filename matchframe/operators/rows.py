"""Keep-first, leaderboards and positions in a whole list."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from matchframe.session import scratch_root
from matchframe.sources.tables import write_table

ColumnLike = str | Column


def _cols(cols: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def keep_first(df: DataFrame, keys: Sequence[ColumnLike], order: Sequence[ColumnLike]) -> DataFrame:
    """One row per key (null keys form one group): the row lowest in ``order``.

    Expressed as ``min_by`` over a struct of all columns, so the work is a
    partial aggregate on every partition followed by one shuffle of at most one
    row per key and partition; a key holding a third of the rows costs no more
    than any other. ``order`` must be total (unique) for a deterministic result.
    """
    names = df.columns
    key_cols = _cols(keys)
    key_names = [f"__k{i}" for i in range(len(key_cols))]
    ordered = F.struct(*_cols(order))
    keyed = df.select(*[k.alias(n) for k, n in zip(key_cols, key_names)],
                      ordered.alias("__o"), F.struct(*names).alias("__row"))
    best = keyed.groupBy(*key_names).agg(F.min_by("__row", "__o").alias("__row"))
    return best.select("__row.*")


def top_ranked(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with 1-based positions; ties get distinct
    positions, so ``order`` should end with a unique tie-break.

    The limit is applied first (a top-k per partition, then one small merge), so
    the numbering window only ever sees ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def with_positions(df: DataFrame, order: Sequence[ColumnLike], out: str = "position") -> DataFrame:
    """Every row with its place in the whole list by ``order``, from 1 without gaps.

    The rows are split into ranges that tasks sort on their own; only the size of
    each range is summed up in one place. ``order`` should end with a unique
    tie-break: then the positions depend neither on the order nor on the split of
    the rows. The sorted rows are written once, since ranges drawn anew might differ.
    """
    spark, by = df.sparkSession, _cols(order)
    ranged = df.repartitionByRange(*by).sortWithinPartitions(*by)
    stored = write_table(ranged.withColumn("__at", F.monotonically_increasing_id()),
                         f"{scratch_root(spark)}/positions/{uuid.uuid4().hex}")
    # The id counts the rows of a task in its low 33 bits; the task's number is above them.
    part, place = F.shiftright("__at", 33), F.col("__at").bitwiseAND((1 << 33) - 1)
    sizes = stored.groupBy(part.alias("__part")).agg(F.count("*").alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    return (stored.join(starts, part == F.col("__part"))
            .select(*df.columns, (F.col("__start") + place + 1).alias(out)))
