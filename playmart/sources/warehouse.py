"""Warehouse sinks: typed Parquet tables with the load's rules applied in flight.

Rules are checked inside the write itself: a NOT NULL column is wrapped in
``coalesce(col, raise_error(...))`` and a width rule in a ``CASE`` that raises.
The first offending row fails the write job, and Spark's commit protocol then
publishes no file, so a table that breaks a rule is never stored, at the cost of
no extra pass over the data.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from playmart.functions import utc_date
from playmart.schemas import TableSpec


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns in stored order, cast to the stored types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])


def guard_not_null(df: DataFrame, columns: list[str] | tuple[str, ...], table: str) -> DataFrame:
    """Make evaluation fail on the first NULL in any of ``columns``."""
    guarded = {c: F.coalesce(F.col(c), F.raise_error(F.lit(f"NOT NULL violated: {table}.{c}")))
               for c in columns}
    return df.select(*[guarded[c].alias(c) if c in guarded else F.col(c) for c in df.columns])


def guard_widths(df: DataFrame, widths: dict[str, int], table: str) -> DataFrame:
    """Make evaluation fail on the first text value longer than its width in UTF-8 bytes."""
    def checked(c: str):
        n = widths[c]
        return (F.when(F.octet_length(F.col(c)) > F.lit(n),
                       F.raise_error(F.lit(f"width {n} exceeded: {table}.{c}")))
                .otherwise(F.col(c)))
    return df.select(*[checked(c).alias(c) if c in widths else F.col(c) for c in df.columns])


def guarded(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform to the spec and attach its NOT NULL and width rules."""
    out = conform(df, spec)
    if spec.not_null:
        out = guard_not_null(out, spec.not_null, spec.name)
    if spec.widths:
        out = guard_widths(out, spec.widths, spec.name)
    return out


def stored_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The table stored at ``path``; None if there is none yet. Any other read error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def sorted_for_storage(df: DataFrame, keys: list[str] | tuple[str, ...],
                       spread: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Range-partition on the keys and sort each partition.

    Files written from the result hold ascending key ranges that meet at most at
    their ends, so Parquet min/max statistics let later scans skip files.
    ``spread`` columns refine the ranges so that a key value shared by many rows
    is split over several tasks. Adaptive execution may merge neighbouring
    ranges, which keeps the order.
    """
    cols = [F.col(k).asc_nulls_first() for k in keys]
    return df.repartitionByRange(*cols, *[F.col(c) for c in spread]).sortWithinPartitions(*cols)


def _swap_folders(spark: SparkSession, path: str, spare: str) -> None:
    hadoop = spark._jvm.org.apache.hadoop.fs
    files = hadoop.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    aside = f"{spare}-{uuid.uuid4().hex}"
    for old, new in ((path, aside), (spare, path), (aside, spare)):
        if not files.rename(hadoop.Path(old), hadoop.Path(new)):
            raise OSError(f"could not rename {old} to {new}")


def _spare_folder(path: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/.{name}.spare"


def _writer(rows: DataFrame, mode: str) -> DataFrameWriter:
    # Names, places and browsers repeat throughout these tables, which zstd uses better than the default.
    return rows.write.mode(mode).option("compression", "zstd")


def replace_rows(rows: DataFrame, path: str) -> None:
    """Make the table at ``path`` hold exactly ``rows``, which may come from the table itself.

    The rows are written once, to a spare folder beside the table that readers of the parent
    folder don't see, and take the table's place when they are complete. A load that fails or
    is killed while it writes leaves the earlier rows as they were. The spare folder then
    holds the earlier rows until the next load writes over them.
    """
    if stored_rows(rows.sparkSession, path) is None:
        _writer(rows, "overwrite").parquet(path)
        return
    spare = _spare_folder(path)
    _writer(rows, "overwrite").parquet(spare)
    _swap_folders(rows.sparkSession, path, spare)


def clear_earlier_rows(spark: SparkSession, spec: TableSpec, path: str) -> None:
    """Write an empty table over the earlier rows that ``replace_rows`` leaves in the spare folder."""
    spark.createDataFrame([], spec.schema).write.mode("overwrite").parquet(_spare_folder(path))


def write_table(df: DataFrame, spec: TableSpec, path: str, mode: str = "overwrite",
                sort: bool = True) -> None:
    """Store a table at ``path``: conform, guard, optionally sort by the spec's key.

    ``mode="append"`` adds rows (a rerun appends again); ``mode="overwrite"``
    replaces the stored contents with exactly these rows, once all of them are
    written and checked.
    """
    out = guarded(df, spec)
    if sort and spec.sort_key:
        out = sorted_for_storage(out, spec.sort_key)
    if mode == "overwrite":
        replace_rows(out, path)
    else:
        _writer(out, mode).parquet(path)


def insert_append(df: DataFrame, spec: TableSpec, path: str) -> None:
    """Append a query result to a table, casting to the stored types."""
    write_table(df, spec, path, mode="append", sort=False)


def reload_table(df: DataFrame, spec: TableSpec, path: str) -> None:
    """Replace a table's contents with a fresh build; repeated reloads are identical."""
    write_table(df, spec, path, mode="overwrite", sort=True)


def insert_into(df: DataFrame, spec: TableSpec, table: str, overwrite: bool = False) -> None:
    """Insert into a catalog table by column position, casting to the stored types.

    ``overwrite=False`` appends (a rerun appends again); ``overwrite=True``
    replaces the table's contents.
    """
    guarded(df, spec).write.insertInto(table, overwrite=overwrite)


def write_sorted(df: DataFrame, path: str, keys: list[str], mode: str = "overwrite") -> None:
    """Store rows ordered by ``keys`` across and within files."""
    sorted_for_storage(df, keys).write.mode(mode).parquet(path)


def write_partitioned_by_day(fact: DataFrame, path: str, time_column: str = "start_time") -> None:
    """Store rows in one folder per UTC date of ``time_column`` (epoch ms).

    Dynamic partition overwrite replaces only the folders of the dates present
    in ``fact``, so rewriting one day leaves every other day untouched. Rows are
    range-partitioned on time first (then on the row key, so that even one busy
    millisecond splits), so each day spreads over many tasks even when one day is
    far larger than the others.
    """
    with_day = fact.withColumn("play_date", utc_date(F.col(time_column)))
    cols = [F.col(time_column).asc_nulls_first()]
    spread = [F.col(c) for c in ("songplay_id",) if c in fact.columns]
    (with_day.repartitionByRange(*cols, *spread).sortWithinPartitions(*cols)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("play_date").parquet(path))


def stored_files_sorted(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Check stored order: files in name order, rows in stored order, key non-decreasing.

    Returns one row (rows, sorted). Each file's rows are numbered in stored
    order and compared with the previous row by a window over the file name
    and row number; only the first and last key of each file meet across files.
    """
    from pyspark.sql import Window
    df = (spark.read.parquet(path)
          .select(F.col(key).alias("k"), F.col("_metadata.file_name").alias("f"),
                  F.col("_metadata.row_index").alias("i")))
    # Within a file: compare each key with the next one.
    w_file = Window.partitionBy("f").orderBy("i")
    within = (df.withColumn("nxt", F.lead("k").over(w_file))
                .select(F.lit(1).alias("r"), (F.col("nxt") < F.col("k")).alias("bad")))
    # Across files (one row per data file): the last key of each file must not
    # exceed the first key of the next file in name order.
    ends = df.groupBy("f").agg(F.min_by("k", "i").alias("first"), F.max_by("k", "i").alias("last"))
    across = (ends.withColumn("next_first", F.lead("first").over(Window.orderBy("f")))
                  .select(F.lit(0).alias("r"), (F.col("next_first") < F.col("last")).alias("bad")))
    return (within.unionByName(across)
            .agg(F.sum("r").cast("bigint").alias("row_count"),
                 (F.count_if(F.coalesce(F.col("bad"), F.lit(False))) == 0).alias("sorted")))
