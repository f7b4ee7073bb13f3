"""Rows with a number of their own, for tables whose ids may be missing or repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import work_dir


def numbered(docs: DataFrame, carry: list[str], purpose: str, **extra) -> DataFrame:
    """``row`` (the columns ``carry``), a unique ``row_id`` and the ``extra`` columns.

    They are stored in the shared folder, because numbers that Spark makes up could change if
    a lost task were run again.
    """
    path = work_dir(docs.sparkSession, purpose)
    docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), *[v.alias(k) for k, v in extra.items()],
                F.monotonically_increasing_id().alias("row_id")).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def unpacked(rows: DataFrame) -> DataFrame:
    """The columns that ``row`` carries."""
    return rows.select("row.*")
