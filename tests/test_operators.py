"""Building blocks on small made-up rows with NULLs and repeats."""

from playmart.operators import aggregates as agg
from playmart.operators import filters as flt
from tests.helpers import normalized


def _rows(spark):
    # Made-up rows: a repeated row, a NULL key, the sentinel text and a backslash in a title.
    data = [("SO1", "One", 3), ("SO1", "One", 3), (None, "Two", 1), ("None", "Thr%e", 2), ("SO4", "a\\b", None)]
    return spark.createDataFrame(data, "song_id string, title string, n int")


def test_distinct_and_counts(spark):
    df = _rows(spark)
    assert agg.distinct_rows(df).count() == 4
    assert agg.distinct_rows(df, ["song_id"]).count() == 4
    assert agg.count_rows(df).first()["count"] == 5
    groups = {r.song_id: r["count"] for r in agg.group_count(df, ["song_id"]).collect()}
    assert groups == {"SO1": 2, None: 1, "None": 1, "SO4": 1}


def test_top_k_breaks_ties_by_key_with_nulls_first(spark):
    top = agg.top_k_groups(_rows(spark), ["song_id"], 3).collect()
    assert [(r.song_id, r["count"]) for r in top] == [("SO1", 2), (None, 1), ("None", 1)]


def test_order_and_preview(spark):
    df = _rows(spark)
    assert [r.n for r in agg.order_by_time(df, "n").collect()] == [1, 2, 3, 3, None]
    assert agg.preview_rows(df, 2).count() == 2
    assert [r.title for r in agg.preview_rows(df, 2, order_by=["title"]).collect()] == ["One", "One"]


def test_filters(spark):
    df = _rows(spark)
    assert normalized(flt.filter_sentinel(df, "song_id", "None").select("song_id").collect()) == \
        normalized([("SO1",), ("SO1",), ("SO4",)])
    assert flt.lookup_rows(df, "n", 3).count() == 2
    assert flt.project_rename(df, {"title": "name"}).columns == ["name"]
    assert flt.project_rename(df).columns == df.columns


def test_like_has_no_escape_character(spark):
    df = _rows(spark)
    assert [r.title for r in flt.search_like(df, "title", "a\\b").collect()] == ["a\\b"]
    assert [r.title for r in flt.search_like(df, "title", "Thr%").collect()] == ["Thr%e"]
    assert [r.title for r in flt.search_like(df, "title", "T_o").collect()] == ["Two"]
    assert flt.search_like(df, "title", "one").count() == 0
