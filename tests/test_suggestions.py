"""User history, near misses, songs played together and the weekly artist report equal their SQL."""

import pytest

from playmart.plans import star_reports, suggestions, user_history
from tests.helpers import assert_same_bag, data_dir

JOBS = [(user_history.dim_user_history, user_history.DIM_USER_HISTORY_SQL),
        (suggestions.link_near_miss_plays, suggestions.LINK_NEAR_MISS_PLAYS_SQL),
        (suggestions.songs_played_together, suggestions.SONGS_PLAYED_TOGETHER_SQL),
        (star_reports.star_weekly_artist_report, star_reports.STAR_WEEKLY_ARTIST_REPORT_SQL)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda v: getattr(v, "__name__", "sql"))
def test_job_equals_sql(spark, sf, job, sql):
    assert assert_same_bag(job(spark, data_dir(sf)), sql, data_dir(sf)) > 0
