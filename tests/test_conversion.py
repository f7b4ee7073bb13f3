"""The conversion model: features by brute force, and ranking and calibration on unseen listeners."""

from pyspark.sql import functions as F

from playmart.plans import conversion
from playmart.sources.tables import read_table
from tests.helpers import data_dir

DAY = conversion.DAY_MS


def test_window_edges_decide_who_is_scored_and_who_converted(spark):
    # Made-up listeners, each with events at the given ages.
    ages = {"stays": [(0, "free"), (8 * DAY, "free")], "switches": [(1, "free"), (7 * DAY, "paid")],
            "too_late": [(5, "free"), (30 * DAY, "paid")], "paid_early": [(0, "free"), (7 * DAY - 1, "paid")],
            "no_early_events": [(7 * DAY, "free")]}
    rows = [(user, 1000.0, 1, 1000 + age, "Thumbs Up", level) for user, seen in ages.items() for age, level in seen]
    events = spark.createDataFrame(rows, "userId string, registration double, sessionId long, ts long, page string, level string")
    got = {r.userId: r.converted for r in conversion.early_features(events).collect()}
    assert got == {"stays": False, "switches": True, "too_late": False}


def _ranking(rows, value):
    """Share of pairs of a switching and a staying listener that the value orders rightly."""
    yes, no = ([value(r) for r in rows if r.converted is c] for c in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_unseen_listeners_are_ranked_and_calibrated(spark):
    folder = data_dir("sf0.01")
    out = conversion.predict_paid_conversion(spark, folder)
    thumbs = conversion.early_features(read_table(spark, folder, "new_listener_events")).select(
        F.col("userId").alias("user_id"), "thumbs_up")
    rows = out.join(thumbs, "user_id").collect()
    assert len(rows) == out.count() > 0
    assert all(0 <= r.conversion_probability <= 1 for r in rows)
    model, plain = _ranking(rows, lambda r: r.conversion_probability), _ranking(rows, lambda r: r.thumbs_up)
    assert model > 0.7 and model > plain - 0.03, (model, plain)
    mean = sum(r.conversion_probability for r in rows) / len(rows)
    assert abs(mean - sum(r.converted for r in rows) / len(rows)) < 0.05


def test_one_outcome_gives_its_share(spark):
    features = spark.createDataFrame([("a", 1.0, *[0.0] * len(conversion.FEATURES), True)],
                                     ["userId", "signed_up", *conversion.FEATURES, "converted"])
    assert [r.conversion_probability for r in conversion.score(features, features).collect()] == [1.0]
    assert [r.conversion_probability for r in conversion.score(features.limit(0), features).collect()] == [0.0]
