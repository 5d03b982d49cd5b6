"""Rule, key and reference checks over any table, as set-based jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def not_null_rules(columns: Sequence[str]) -> list[tuple[str, Column]]:
    """``<column>_not_null`` rules: each fails where the column is null."""
    return [(f"{c}_not_null", F.col(c).isNull()) for c in columns]


def rule_violations(df: DataFrame, table_name: str, id_col: str,
                    rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per row of ``df`` breaking at least one rule: table_name,
    record_id and the sorted names of the broken rules.

    Each rule is a (name, fails) pair; a rule whose test is null passes, as in
    SQL CHECK constraints. One narrow pass, no shuffle."""
    broken = F.array_compact(F.array(*[F.when(F.coalesce(fails, F.lit(False)), F.lit(name))
                                       for name, fails in rules]))
    return (df.select(F.col(id_col).cast("long").alias("record_id"), F.array_sort(broken).alias("rules"))
            .filter(F.size("rules") > 0)
            .select(F.lit(table_name).alias("table_name"), "record_id", "rules"))


def duplicate_keys(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows (rows with a null key part ignored):
    table_name, key_name ('a+b'), key_value ('x|y') and rows."""
    cond = None
    for c in key:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    counted = df.filter(cond).groupBy(*key).agg(F.count("*").alias("rows")).filter(F.col("rows") > 1)
    return counted.select(F.lit(table_name).alias("table_name"), F.lit("+".join(key)).alias("key_name"),
                          F.concat_ws("|", *[F.col(c).cast("string") for c in key]).alias("key_value"),
                          "rows")


def broken_references(child: DataFrame, table_name: str, id_col: str, fk_col: str,
                      parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-null foreign keys of ``child`` with no parent row: table_name,
    record_id, column_name and missing_id. An anti-join against the parent keys."""
    keys = parent.select(F.col(parent_key).alias("__pk"))
    return (child.filter(F.col(fk_col).isNotNull())
            .join(keys, F.col(fk_col) == F.col("__pk"), "left_anti")
            .select(F.lit(table_name).alias("table_name"), F.col(id_col).cast("long").alias("record_id"),
                    F.lit(fk_col).alias("column_name"), F.col(fk_col).cast("long").alias("missing_id")))
