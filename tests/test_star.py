"""The star tables match their reference SQL on the project's tables."""

import pytest

from playmart.plans import star
from playmart.sources import staging
from tests.helpers import assert_same_bag, data_dir

SFS = ["sf0.001", "sf0.01"]


def _stages(spark, folder):
    return staging.stage_event_log(spark, folder), staging.stage_song_catalog(spark, folder)


@pytest.mark.parametrize("sf", SFS + ["odd"])
def test_fact_songplay(spark, sf):
    folder = data_dir(sf)
    ev, so = _stages(spark, folder)
    n = assert_same_bag(star.fact_songplay(ev, so), star.FACT_SONGPLAY_SQL, folder)
    assert n > 0


@pytest.mark.parametrize("sf", SFS + ["odd"])
def test_dimensions(spark, sf):
    folder = data_dir(sf)
    ev, so = _stages(spark, folder)
    assert_same_bag(star.dim_user(ev), star.DIM_USER_SQL, folder)
    assert_same_bag(star.dim_song(so), star.DIM_SONG_SQL, folder)
    assert_same_bag(star.dim_artist(ev, so), star.DIM_ARTIST_SQL, folder)
    assert_same_bag(star.dim_time(ev), star.DIM_TIME_SQL, folder)
