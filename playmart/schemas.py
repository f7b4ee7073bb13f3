"""Table specifications: one place for column order, types and rules.

Each star table has one spec that drives its casts, its NOT NULL check, its
declared (unenforced) primary key and the key it is stored sorted by. Staging
tables hold every column as text, in the order the raw JSON fields are mapped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw event fields in staging order; the n-th field fills the n-th column.
EVENT_STAGE_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userAgent", "userId",
]

# Raw song-record fields in staging order.
SONG_STAGE_COLUMNS = [
    "artist_id", "artist_latitude", "artist_location", "artist_longitude",
    "artist_name", "duration", "num_songs", "song_id", "title", "year",
]

EVENT_STAGE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EVENT_STAGE_COLUMNS])
SONG_STAGE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SONG_STAGE_COLUMNS])

# Typed raw event rows as parsed from the log files, with the file they came from.
LISTEN_EVENTS_SCHEMA = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.LongType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

SONG_CATALOG_SCHEMA = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("num_songs", T.LongType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("source_file", T.StringType()),
])


@dataclass(frozen=True)
class TableSpec:
    """Columns in stored order with their types and the rules the load enforces."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    not_null: tuple[str, ...] = ()
    primary_key: str | None = None
    sort_key: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t) for c, t in self.columns])


def _text(names: list[str]) -> tuple[tuple[str, T.DataType], ...]:
    return tuple((n, T.StringType()) for n in names)


EVENT_STAGE = TableSpec("event_stage", _text(EVENT_STAGE_COLUMNS), widths={"gender": 4})
# The declared key artist_id implies NOT NULL.
SONG_STAGE = TableSpec("song_stage", _text(SONG_STAGE_COLUMNS), not_null=("artist_id",),
                       primary_key="artist_id")

FACT_SONGPLAY = TableSpec(
    "fact_songplay",
    (("songplay_id", T.StringType()), ("start_time", T.LongType()), ("user_id", T.IntegerType()),
     ("level", T.StringType()), ("song_id", T.StringType()), ("artist_id", T.StringType()),
     ("session_id", T.IntegerType()), ("location", T.StringType()), ("user_agent", T.StringType())),
    not_null=("songplay_id", "start_time", "user_id", "level"),
    primary_key="songplay_id", sort_key=("start_time",))

DIM_USER = TableSpec(
    "dim_user",
    (("user_id", T.IntegerType()), ("first_name", T.StringType()), ("last_name", T.StringType()),
     ("gender", T.StringType()), ("level", T.StringType())),
    not_null=("user_id", "level"), primary_key="user_id", sort_key=("user_id",))

DIM_SONG = TableSpec(
    "dim_song",
    (("song_id", T.StringType()), ("title", T.StringType()), ("artist_id", T.StringType()),
     ("year", T.IntegerType()), ("duration", T.DoubleType())),
    not_null=("song_id", "title"), primary_key="song_id", sort_key=("song_id",))

DIM_ARTIST = TableSpec(
    "dim_artist",
    (("artist_id", T.StringType()), ("name", T.StringType()), ("location", T.StringType()),
     ("latitude", T.DoubleType()), ("longitude", T.DoubleType())),
    not_null=("artist_id", "name"), primary_key="artist_id", sort_key=("artist_id",))

DIM_TIME = TableSpec(
    "dim_time",
    (("time_key", T.LongType()), ("start_time", T.TimestampNTZType()), ("hour", T.IntegerType()),
     ("day", T.IntegerType()), ("week", T.IntegerType()), ("month", T.IntegerType()),
     ("year", T.IntegerType()), ("weekday", T.StringType())),
    not_null=("time_key", "start_time", "hour", "day", "week", "month", "year", "weekday"),
    primary_key="time_key", sort_key=("time_key",))

STAR_TABLES = (FACT_SONGPLAY, DIM_USER, DIM_SONG, DIM_ARTIST, DIM_TIME)
ALL_TABLES = (EVENT_STAGE, SONG_STAGE) + STAR_TABLES
TABLES_BY_NAME = {t.name: t for t in ALL_TABLES}

# Object-key prefix of the dated log files of the loaded month.
MONTH_PREFIX = "log_data/2018/11/2018"
# The page value that marks a song play.
PLAY_PAGE = "NextSong"
# The page that shows an advert between songs.
ADVERT_PAGE = "Roll Advert"
# The song id text the fact table leaves out.
SONG_ID_SENTINEL = "None"
