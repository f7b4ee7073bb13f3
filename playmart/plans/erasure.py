"""Erase users from a stored star warehouse, as a user who leaves may ask for.

Three tables hold rows of users. Each is rewritten without them and takes the place of the
earlier one when it is complete, so other users' rows stay readable throughout. The staging table
comes last: the cancellations stand in it, so a run after one that stopped halfway finds the same
users again and finishes. At the end no earlier copy of the rows is left beside the tables either.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.plans import pipeline, reports, star
from playmart.schemas import DIM_USER, EVENT_STAGE, FACT_SONGPLAY, TableSpec
from playmart.session import work_dir
from playmart.sources.tables import read_in_small_tasks
from playmart.sources.warehouse import clear_earlier_rows
from playmart.sources.warehouse import write_table as store_table

CANCELLED_PAGE = "Cancellation Confirmation"
# Tables with rows of users, in the order in which they are rewritten, and the column that names the user.
USER_TABLES = ((DIM_USER, "user_id"), (FACT_SONGPLAY, "user_id"), (EVENT_STAGE, "userId"))


def cancelled_users(events: DataFrame) -> DataFrame:
    """``user_id`` of everyone who confirmed a cancellation; events without a user don't count."""
    return events.where((F.col("page") == CANCELLED_PAGE) & (F.col("userId") != "")).select(F.col("userId").alias("user_id")).distinct()


def write_table(rows: DataFrame, table: TableSpec, path: str) -> None:
    """Put the kept rows of a stored table in its place.

    They were stored in order, so each task sorts what it read and no row is shuffled again.
    """
    store_table(rows.sortWithinPartitions(*table.sort_key) if table.sort_key else rows, table, path, sort=False)


def erase_users(spark: SparkSession, warehouse: str, users: DataFrame) -> DataFrame:
    """Remove all rows of ``users`` (text ``user_id``) from the tables below ``warehouse``.

    Returns ``user_id, table_name, rows_erased`` for every user and table, also where there was
    nothing to remove. After a stop, the next run reports the rows that were still there.
    """
    folder = work_dir(spark, "erasure")
    users.select("user_id").distinct().write.parquet(f"{folder}/users")
    users = spark.read.parquet(f"{folder}/users")

    def keys(table_type: str) -> DataFrame:
        return users.select("user_id", F.col("user_id").try_cast(table_type).alias("erased_key"))

    counts, kept = [], {}
    for table, column in USER_TABLES:
        rows = read_in_small_tasks(spark, f"{warehouse}/{table.name}", table.schema)
        erased = keys(table.schema[column].dataType.simpleString())
        stored = rows.groupBy(F.col(column).alias("stored_key")).agg(F.count(F.lit(1)).alias("rows_erased"))
        counts.append(erased.join(stored, F.col("erased_key") == F.col("stored_key"), "left")
                      .select("user_id", F.lit(table.name).alias("table_name"), F.coalesce("rows_erased", F.lit(0)).alias("rows_erased")))
        # Rows without a user match nobody and stay.
        kept[table.name] = rows.join(erased.select("erased_key"), F.col(column) == F.col("erased_key"), "left_anti")
    reduce(DataFrame.unionByName, counts).write.parquet(f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report")
    touched = {r.table_name for r in report.where("rows_erased > 0").select("table_name").distinct().collect()}
    for table, _ in USER_TABLES:
        path = f"{warehouse}/{table.name}"
        if table.name in touched:
            write_table(kept[table.name], table, path)
        clear_earlier_rows(spark, table, path)
    return report


def erase_cancelled_users(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Erase everyone who cancelled from ``warehouse``, or from a fresh one loaded from the raw tables."""
    if warehouse is None:
        warehouse = work_dir(spark, "warehouse")
        pipeline.run_star_etl(spark, data_dir, warehouse)
    events = spark.read.schema(EVENT_STAGE.schema).parquet(f"{warehouse}/{EVENT_STAGE.name}")
    return erase_users(spark, warehouse, cancelled_users(events))


ERASE_CANCELLED_USERS_SQL = f"""
WITH users AS (SELECT user_id FROM ({reports.CANCELLATION_EVENTS_SQL}) WHERE user_id <> ''),
stored AS (
  SELECT 'event_stage' AS table_name, CAST(userId AS VARCHAR) AS k, count(*) AS n FROM listen_events
    WHERE starts_with(source_file, 'log_data/2018/11/2018') GROUP BY ALL
  UNION ALL SELECT 'fact_songplay', CAST(user_id AS VARCHAR), count(*) FROM ({star.FACT_SONGPLAY_SQL}) GROUP BY ALL
  UNION ALL SELECT 'dim_user', CAST(user_id AS VARCHAR), count(*) FROM ({star.DIM_USER_SQL}) GROUP BY ALL)
SELECT u.user_id, t.table_name, coalesce(s.n, 0) AS rows_erased
FROM users u CROSS JOIN (VALUES ('event_stage'), ('fact_songplay'), ('dim_user')) t(table_name)
LEFT JOIN stored s ON s.table_name = t.table_name
  AND s.k = CASE WHEN t.table_name = 'event_stage' THEN u.user_id ELSE CAST(TRY_CAST(u.user_id AS INTEGER) AS VARCHAR) END
"""
