"""Projections and row filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.schemas import PLAY_PAGE


def project_rename(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Select all columns, or the ``source -> target`` renamed subset in order."""
    if not mapping:
        return df.select("*")
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def filter_plays(events: DataFrame, page_column: str = "page") -> DataFrame:
    """Keep song plays: rows whose page is exactly ``NextSong``."""
    return events.where(F.col(page_column) == F.lit(PLAY_PAGE))


def filter_sentinel(df: DataFrame, column: str, sentinel: str) -> DataFrame:
    """Drop rows whose column equals the sentinel text; NULL is dropped as well."""
    return df.where(F.col(column) != F.lit(sentinel))


def lookup_rows(df: DataFrame, column: str, value) -> DataFrame:
    """Every row whose column equals ``value``."""
    return df.where(F.col(column) == F.lit(value))


def search_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose column matches a SQL LIKE pattern (``%``, ``_``, no escape).

    Matching is case-sensitive and covers the whole value; NULL never matches.
    Any backslash in the pattern is taken literally.
    """
    return df.where(F.col(column).like(pattern.replace("\\", "\\\\")))
