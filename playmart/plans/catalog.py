"""Catalog diagnostics: value rules, conflicting artist records, shared titles,
how plays match the catalog, and exact repeats in the event log.

Matching plays against the catalog never pairs rows one by one: plays first
shrink to per-(artist, title) play counts, and the catalog to per-key song
counts, so the joins meet one row per distinct key however many plays there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.filters import filter_sentinel
from playmart.plans import reports
from playmart.schemas import SONG_ID_SENTINEL
from playmart.sources import tables


def _distinct_with_null(col: str) -> F.Column:
    """Distinct values counting NULL as one value (a struct holding NULL is not NULL)."""
    return F.count_distinct(F.struct(F.col(col)))


# --- value rules ----------------------------------------------------------------

# Catalog value rules: name and the condition that breaks it.
SONG_RULES = [
    ("song_id_none", "song_id = 'None'"),
    ("year_unknown", "year = 0"),
    ("coordinates_missing", "artist_latitude IS NULL OR artist_longitude IS NULL"),
    ("coordinates_out_of_range",
     "artist_latitude < -90 OR artist_latitude > 90 OR artist_longitude < -180 OR artist_longitude > 180"),
    ("duration_not_positive", "duration <= 0"),
    ("location_empty", "artist_location = ''"),
    ("title_untrimmed", "regexp_matches(title, '^\\s|\\s$')"),
]


def validate_song_catalog(songs: DataFrame) -> DataFrame:
    """Records breaking each catalog value rule; every rule reported, one pass."""
    conds = {
        "song_id_none": F.col("song_id") == SONG_ID_SENTINEL,
        "year_unknown": F.col("year") == 0,
        "coordinates_missing": F.col("artist_latitude").isNull() | F.col("artist_longitude").isNull(),
        "coordinates_out_of_range": ((F.col("artist_latitude") < -90) | (F.col("artist_latitude") > 90)
                                     | (F.col("artist_longitude") < -180) | (F.col("artist_longitude") > 180)),
        "duration_not_positive": F.col("duration") <= 0,
        "location_empty": F.col("artist_location") == "",
        "title_untrimmed": F.col("title").rlike(r"^\s|\s$"),
    }
    names = [n for n, _ in SONG_RULES]
    counts = songs.agg(F.count(F.lit(1)).alias("_checked"),
                       *[F.count_if(F.coalesce(conds[n], F.lit(False))).alias(f"_r{i}")
                         for i, n in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"_r{i}").alias("rows"),
                              F.col("_checked").alias("checked")) for i, n in enumerate(names)])
    return counts.select(F.inline(rows))


VALIDATE_SONG_CATALOG_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS rule, count(*) FILTER (WHERE coalesce({cond}, false)) AS rows, "
    f"count(*) AS checked FROM song_catalog" for name, cond in SONG_RULES)


def artist_attribute_conflicts(songs: DataFrame) -> DataFrame:
    """Artist ids whose records disagree on name, location or coordinates."""
    return (songs.groupBy("artist_id")
            .agg(_distinct_with_null("artist_name").alias("names"),
                 _distinct_with_null("artist_location").alias("locations"),
                 F.count_distinct(F.struct("artist_latitude", "artist_longitude")).alias("coordinates"))
            .where((F.col("names") > 1) | (F.col("locations") > 1) | (F.col("coordinates") > 1)))


ARTIST_ATTRIBUTE_CONFLICTS_SQL = """
SELECT artist_id, count(DISTINCT {'v': artist_name}) AS names,
       count(DISTINCT {'v': artist_location}) AS locations,
       count(DISTINCT {'a': artist_latitude, 'o': artist_longitude}) AS coordinates
FROM song_catalog GROUP BY artist_id
HAVING count(DISTINCT {'v': artist_name}) > 1 OR count(DISTINCT {'v': artist_location}) > 1
    OR count(DISTINCT {'a': artist_latitude, 'o': artist_longitude}) > 1
"""


def title_collisions(songs: DataFrame) -> DataFrame:
    """Titles held by several distinct song ids (id ``None`` left out)."""
    return (filter_sentinel(songs, "song_id", SONG_ID_SENTINEL).groupBy("title")
            .agg(F.count_distinct("song_id").alias("songs"), F.count_distinct("artist_id").alias("artists"))
            .where(F.col("songs") > 1))


TITLE_COLLISIONS_SQL = """
SELECT title, count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists
FROM song_catalog WHERE song_id <> 'None' GROUP BY title HAVING count(DISTINCT song_id) > 1
"""


# --- plays against the catalog ----------------------------------------------------

def _play_pairs(events: DataFrame) -> DataFrame:
    """Month plays reduced to (artist, song, plays)."""
    return reports.month_plays(events).groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))


def _count_by(songs: DataFrame, cols: list[str], names: list[str], alias: str) -> DataFrame:
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return (songs.where(present)
            .groupBy(*[F.col(c).alias(n) for c, n in zip(cols, names)])
            .agg(F.count(F.lit(1)).alias(alias)))


def fact_fanout_per_play(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Distribution of fact rows per play: matches on artist + on title - on both."""
    s = filter_sentinel(songs, "song_id", SONG_ID_SENTINEL)
    by_artist = _count_by(s, ["artist_name"], ["a_artist"], "n_artist")
    by_title = _count_by(s, ["title"], ["t_song"], "n_title")
    by_both = _count_by(s, ["artist_name", "title"], ["b_artist", "b_song"], "n_both")
    pairs = _play_pairs(events)
    joined = (pairs.join(by_artist, F.col("artist") == F.col("a_artist"), "left")
              .join(by_title, F.col("song") == F.col("t_song"), "left")
              .join(by_both, (F.col("artist") == F.col("b_artist")) & (F.col("song") == F.col("b_song")), "left"))
    fanout = (F.coalesce(F.col("n_artist"), F.lit(0)) + F.coalesce(F.col("n_title"), F.lit(0))
              - F.coalesce(F.col("n_both"), F.lit(0)))
    return (joined.groupBy(fanout.cast("bigint").alias("fanout"))
            .agg(F.sum("plays").cast("bigint").alias("plays")))


FACT_FANOUT_PER_PLAY_SQL = """
WITH plays AS (SELECT * FROM listen_events
               WHERE starts_with(source_file, 'log_data/2018/11/2018') AND page = 'NextSong'),
s AS (SELECT * FROM song_catalog WHERE song_id <> 'None'),
f AS (SELECT (SELECT count(*) FROM s WHERE s.artist_name = p.artist OR s.title = p.song) AS fanout
      FROM plays p)
SELECT CAST(fanout AS BIGINT) AS fanout, count(*) AS plays FROM f GROUP BY fanout
"""

# Classes of how a play matches the catalog, in report order.
MATCH_CLASSES = ["both", "artist_only", "title_only", "none"]


def catalog_match_coverage(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays per match class (both, artist only, title only, none) and their share."""
    artists = songs.select(F.col("artist_name").alias("a_artist")).distinct().withColumn("has_a", F.lit(True))
    titles = songs.select(F.col("title").alias("t_song")).distinct().withColumn("has_t", F.lit(True))
    both = (songs.select(F.col("artist_name").alias("b_artist"), F.col("title").alias("b_song"))
            .distinct().withColumn("has_b", F.lit(True)))
    pairs = _play_pairs(events)
    flagged = (pairs.join(artists, F.col("artist") == F.col("a_artist"), "left")
               .join(titles, F.col("song") == F.col("t_song"), "left")
               .join(both, (F.col("artist") == F.col("b_artist")) & (F.col("song") == F.col("b_song")), "left"))
    cls = (F.when(F.col("has_b"), "both").when(F.col("has_a"), "artist_only")
           .when(F.col("has_t"), "title_only").otherwise("none"))
    # One row of per-class sums, then one output row per class (a class without plays gets 0).
    sums = flagged.select(cls.alias("c"), "plays").agg(
        F.sum("plays").alias("_total"),
        *[F.coalesce(F.sum(F.when(F.col("c") == name, F.col("plays"))), F.lit(0)).alias(f"_c{i}")
          for i, name in enumerate(MATCH_CLASSES)])
    rows = F.array(*[F.struct(F.lit(name).alias("match_class"), F.col(f"_c{i}").cast("bigint").alias("plays"),
                              F.try_divide(F.col(f"_c{i}").cast("double"), F.col("_total")).alias("share"))
                     for i, name in enumerate(MATCH_CLASSES)])
    return sums.select(F.inline(rows))


CATALOG_MATCH_COVERAGE_SQL = """
WITH plays AS (SELECT * FROM listen_events
               WHERE starts_with(source_file, 'log_data/2018/11/2018') AND page = 'NextSong'),
c AS (SELECT CASE
        WHEN EXISTS (SELECT 1 FROM song_catalog s WHERE s.artist_name = p.artist AND s.title = p.song) THEN 'both'
        WHEN EXISTS (SELECT 1 FROM song_catalog s WHERE s.artist_name = p.artist) THEN 'artist_only'
        WHEN EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = p.song) THEN 'title_only'
        ELSE 'none' END AS match_class FROM plays p),
k AS (SELECT unnest(['both', 'artist_only', 'title_only', 'none']) AS match_class),
g AS (SELECT k.match_class, count(c.match_class) AS plays FROM k LEFT JOIN c USING (match_class)
      GROUP BY k.match_class)
SELECT match_class, plays, plays / sum(plays) OVER () AS share FROM g
"""


# --- exact repeats ---------------------------------------------------------------

def dedupe_event_log(events: DataFrame) -> DataFrame:
    """One row per distinct event row with the number of copies it had."""
    cols = events.columns
    return events.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


DEDUPE_EVENT_LOG_SQL = """
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
       registration, sessionId, song, status, ts, userAgent, userId, source_file, count(*) AS copies
FROM listen_events
GROUP BY ALL
"""


# --- jobs over a data folder -----------------------------------------------------

def validate_song_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog value-rule counts."""
    return validate_song_catalog(tables.song_catalog(spark, data_dir))


def artist_attribute_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists whose catalog records disagree."""
    return artist_attribute_conflicts(tables.song_catalog(spark, data_dir))


def title_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles shared by several songs."""
    return title_collisions(tables.song_catalog(spark, data_dir))


def fact_fanout_per_play_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per play, as a distribution."""
    return fact_fanout_per_play(tables.listen_events(spark, data_dir), tables.song_catalog(spark, data_dir))


def catalog_match_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How plays match the catalog."""
    return catalog_match_coverage(tables.listen_events(spark, data_dir), tables.song_catalog(spark, data_dir))


def dedupe_event_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event rows with their copy counts."""
    return dedupe_event_log(tables.listen_events(spark, data_dir))
