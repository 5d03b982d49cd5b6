"""Ordered scans within groups that stay distributed when one group is huge.

A window partitioned by a key sends the whole key to one task. These scans
split each key's rows into buckets of consecutive positions (``pos >> bits``):
an aggregate gives one value per (key, bucket), a short window over a key's
buckets carries the scan across buckets, and a window within each (key,
bucket) finishes it. No step holds more than one bucket of a key, or more
than the bucket summaries of a key, so a key holding a third of all rows is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

DEFAULT_BUCKET_BITS = 20


def large(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that grows with the data, so that both sides are shuffled.
    Ids take so little room in files that Spark may take millions of rows for a small table,
    collect them on the driver and send them all to every executor."""
    return df.hint("merge")


def _bucketed(df: DataFrame, pos: str, bits: int) -> DataFrame:
    return df.withColumn("__b", F.shiftright(F.col(pos), bits))


def _join_null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Inner join on ``cols`` treating nulls as equal, keeping the left's columns."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols],
                           *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        eq = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = eq if cond is None else cond & eq
    return left.join(large(renamed), cond).drop(*[f"__r_{c}" for c in cols])


def running(df: DataFrame, keys: Sequence[str], pos: str, sums: Mapping[str, str] | None = None, lasts: Mapping[str, str] | None = None,
            nexts: Mapping[str, str] | None = None, bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Add columns that look along the rows with the same ``keys`` in order of ``pos``.

    Each maps the new column to the one it is made from: ``sums`` adds up the rows with
    a strictly smaller ``pos`` (0 when there are none), ``lasts`` takes the nearest value before that isn't null,
    and ``nexts`` the nearest one after."""
    keys, sums, lasts, nexts = list(keys), dict(sums or {}), dict(lasts or {}), dict(nexts or {})
    b = _bucketed(df, pos, bits)

    def present(c: str, pick: Callable) -> Column:
        return pick(F.when(F.col(c).isNotNull(), F.col(c)), F.when(F.col(c).isNotNull(), F.col(pos)))

    totals = b.groupBy(*keys, "__b").agg(
        *[F.sum(c).alias(f"__t_{o}") for o, c in sums.items()], *[present(c, F.max_by).alias(f"__t_{o}") for o, c in lasts.items()],
        *[present(c, F.min_by).alias(f"__t_{o}") for o, c in nexts.items()])

    def around(within: WindowSpec, between: Callable, value: Callable) -> dict[str, Column]:
        before, after = between(within, Window.unboundedPreceding, -1), between(within, 1, Window.unboundedFollowing)
        return ({o: F.coalesce(F.sum(value(o, c)).over(before), F.lit(0)) for o, c in sums.items()}
                | {o: F.last(value(o, c), ignorenulls=True).over(before) for o, c in lasts.items()}
                | {o: F.first(value(o, c), ignorenulls=True).over(after) for o, c in nexts.items()})

    over_buckets = around(Window.partitionBy(*keys).orderBy("__b"), lambda w, a, z: w.rowsBetween(a, z), lambda o, _: f"__t_{o}")
    base = totals.select(*keys, "__b", *[c.alias(f"__o_{o}") for o, c in over_buckets.items()])
    inside = around(Window.partitionBy(*keys, "__b").orderBy(pos), lambda w, a, z: w.rangeBetween(a, z), lambda _, c: c)
    within = b.select("*", *[c.alias(f"__i_{o}") for o, c in inside.items()])
    joined = _join_null_safe(within, base, [*keys, "__b"])
    return joined.select(*df.columns, *[
        (F.col(f"__o_{o}") + F.col(f"__i_{o}") if o in sums else F.coalesce(f"__i_{o}", f"__o_{o}")).alias(o) for o in inside])


def prefix_sum(df: DataFrame, keys: Sequence[str], pos: str, value: str, out: str,
               bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows with the same ``keys`` and a
    strictly smaller ``pos`` (0 when there are none)."""
    return running(df, keys, pos, sums={out: value}, bits=bits)


def last_before(df: DataFrame, keys: Sequence[str], pos: str, value: str, out: str,
                bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Add ``out``: ``value`` of the row with the same ``keys`` and the greatest
    strictly smaller ``pos`` among rows whose ``value`` is not null."""
    return running(df, keys, pos, lasts={out: value}, bits=bits)
