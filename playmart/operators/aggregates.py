"""Distinct rows, counts, group counts, ordering and top-k.

Group counts aggregate partially on the map side, so a hot group sends one
partial count per input partition rather than its rows. Top-k runs as
``TakeOrderedAndProject``: each partition keeps its k best rows before merging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, columns: list[str | Column] | None = None) -> DataFrame:
    """Whole-row de-duplication over ``columns`` (all by default); NULLs compare equal."""
    return (df.select(*columns) if columns else df).distinct()


def count_rows(df: DataFrame, alias: str = "count") -> DataFrame:
    """One row holding ``COUNT(*)``."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def group_count(df: DataFrame, keys: list[str], alias: str = "count") -> DataFrame:
    """``COUNT(*)`` per group; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def top_k_groups(df: DataFrame, keys: list[str], k: int, alias: str = "count") -> DataFrame:
    """The k largest groups, ties broken by the keys ascending with NULLs first."""
    return (group_count(df, keys, alias)
            .orderBy(F.col(alias).desc(), *[F.col(c).asc_nulls_first() for c in keys])
            .limit(k))


def order_by_time(df: DataFrame, column: str) -> DataFrame:
    """Sort ascending on a numeric time column, NULLs last."""
    return df.orderBy(F.col(column).asc_nulls_last())


def preview_rows(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` in the given order."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)
