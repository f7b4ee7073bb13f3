"""Raw file loads, the lasting warehouse and the audit, on small files and rows made up for the tests."""

import json
import os

import pytest

from playmart.plans import audit
from playmart.schemas import EVENT_STAGE_COLUMNS, SONG_STAGE_COLUMNS
from playmart.session import work_dir


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as out:
        out.write(text)


def _event(user="1", ts="1000", **other):
    return {**dict.fromkeys(EVENT_STAGE_COLUMNS), "userId": user, "ts": ts, "itemInSession": "0", "page": "NextSong",
            "level": "free", "artist": "A", "song": "S", **other}


def _frames(spark, events):
    song = dict(zip(SONG_STAGE_COLUMNS, ["AR1", None, "", None, "A", "1.5", "1", "SO1", "S", "2000"]))
    text = lambda names: ", ".join(f"{n} string" for n in names)
    return (spark.createDataFrame([tuple(e[c] for c in EVENT_STAGE_COLUMNS) for e in events], text(EVENT_STAGE_COLUMNS)),
            spark.createDataFrame([tuple(song.values())], text(SONG_STAGE_COLUMNS)))


def test_a_table_appended_twice_shows_in_the_audit(spark):
    warehouse = work_dir(spark, "test")
    events, songs = _frames(spark, [_event(), _event(user="2")])
    audit.store_star(events, songs, warehouse)
    spark.read.parquet(f"{warehouse}/dim_user").write.parquet(f"{warehouse}/again")
    spark.read.parquet(f"{warehouse}/again").write.mode("append").parquet(f"{warehouse}/dim_user")
    got = {r.table_name: tuple(r)[1:] for r in audit.audit_star(spark, warehouse, audit.true_star(events, songs)).collect()}
    assert got["dim_user"] == (4, 2, 0, 2, 2)
    assert got["fact_songplay"] == (2, 2, 0, 0, None)
