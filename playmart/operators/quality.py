"""Generic data-quality operators.

Each check is one aggregation over its table, so a check over many columns is
still a single pass, and only a report of a few rows per table remains. Reports
are unpivoted with ``inline`` over a literal-sized array (no driver round trip).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, Spark type name, non-NULL rows, all rows."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"_nn{i}").alias("non_null"), F.col("_rows").alias("row_count"))
                     for i, f in enumerate(fields)])
    return counts.select(F.inline(rows))


def null_violations(df: DataFrame, table: str, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Per column: rows where it is NULL, as (table_name, column_name, violations)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_v{i}") for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                              F.col(f"_v{i}").alias("violations")) for i, c in enumerate(columns)])
    return counts.select(F.inline(rows))


def width_violations(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Per column: declared width in bytes, largest byte length, values over the width."""
    parts = []
    for c, n in widths.items():
        length = F.octet_length(F.col(c))
        parts.append(df.agg(F.lit(c).alias("column_name"), F.lit(n).cast("int").alias("width"),
                            F.max(length).cast("int").alias("max_bytes"),
                            F.count_if(length > n).alias("violations")))
    return _union(parts)


def key_duplicates(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by several rows, and the rows beyond the first for each."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                      F.count_if(F.col("n") > 1).alias("duplicate_keys"),
                      F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0))
                      .cast("bigint").alias("excess_rows"))


def duplicate_verdict(df: DataFrame, table: str, keys: list[str] | None) -> DataFrame:
    """Rows, groups of ``keys`` holding several rows, and whether any exists.

    With ``keys=None`` only the row count is reported and the other two are NULL.
    """
    if keys is None:
        return df.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                      F.lit(None).cast("bigint").alias("duplicate_groups"),
                      F.lit(None).cast("boolean").alias("has_duplicates"))
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return (groups.agg(F.lit(table).alias("table_name"),
                       F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                       F.count_if(F.col("n") > 1).alias("duplicate_groups"))
            .withColumn("has_duplicates", F.col("duplicate_groups") > 0))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack reports with the same columns."""
    return _union(frames)
