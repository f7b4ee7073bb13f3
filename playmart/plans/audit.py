"""Audit star tables as they are stored, against the tables that the raw files would give."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.quality import duplicate_verdict
from playmart.plans import star
from playmart.plans.pipeline import STAR_BUILDS
from playmart.plans.quality import DUPLICATE_CHECK_KEYS
from playmart.plans.raw_load import count_copies
from playmart.schemas import STAR_TABLES, TableSpec
from playmart.sources import log_lines
from playmart.sources.tables import read_in_small_tasks
from playmart.sources.warehouse import conform, write_table


def store_star(events: DataFrame, songs: DataFrame, warehouse: str) -> None:
    """Build the five star tables from staged rows and store them; plays that break a rule are left out."""
    plays = log_lines.passing_plays(events)
    for table, build, sort in STAR_BUILDS:
        write_table(build(plays, songs), table, f"{warehouse}/{table.name}", sort=sort)


def true_star(events: DataFrame, songs: DataFrame) -> dict[str, DataFrame]:
    """The five star tables that staged rows should give, by name."""
    plays = log_lines.passing_plays(events)
    return {"fact_songplay": star.fact_songplay(plays, songs), "dim_user": star.dim_user(plays),
            "dim_song": star.dim_song(songs), "dim_artist": star.dim_artist(plays, songs), "dim_time": star.dim_time(plays)}


def audit_table(stored: DataFrame, true: DataFrame, table: TableSpec) -> DataFrame:
    """One row: rows on both sides, missing and surplus copies, and repeated groups of the stored side."""
    copies = count_copies(conform(stored, table), conform(true, table), table.column_names, "s", "t")

    def total(of: F.Column) -> F.Column:
        return F.coalesce(F.sum(of), F.lit(0)).cast("bigint")

    counts = copies.agg(total(F.col("s")).alias("stored_rows"), total(F.col("t")).alias("true_rows"),
                        total(F.greatest(F.col("t") - F.col("s"), F.lit(0))).alias("missing_rows"),
                        total(F.greatest(F.col("s") - F.col("t"), F.lit(0))).alias("surplus_rows"))
    repeats = duplicate_verdict(stored, table.name, DUPLICATE_CHECK_KEYS.get(table.name)).select("table_name", "duplicate_groups")
    # Both sides are one row.
    return counts.join(repeats, F.lit(True)).select("table_name", *counts.columns, "duplicate_groups")


def audit_star(spark: SparkSession, warehouse: str, true: dict[str, DataFrame]) -> DataFrame:
    """Compare each star table stored below ``warehouse`` with its true rows, copies included."""
    return reduce(DataFrame.unionByName, [
        audit_table(read_in_small_tasks(spark, f"{warehouse}/{table.name}"), true[table.name], table) for table in STAR_TABLES])
