"""Places counted across partitions equal those of one sorted list, with hot and NULL groups."""

from pyspark.sql import functions as F

from playmart.operators.ranking import numbered_within, stored_in_order
from playmart.session import work_dir


def test_numbers_within_groups(spark):
    # Made-up rows: one group has half of them, and another has no name.
    rows = spark.range(5000).select(
        F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 5 == 0, None).otherwise(F.concat(F.lit("g"), F.col("id") % 9)).alias("group"),
        (F.col("id") * 7919 % 5003).alias("value")).repartition(7)
    numbered = numbered_within(rows, ["group"], ["value"], work_dir(spark, "test_ranking")).collect()
    groups: dict = {}
    for r in rows.collect():
        groups.setdefault(r.group, []).append(r.value)
    expected = {(g, v, i, len(values)) for g, values in groups.items() for i, v in enumerate(sorted(values))}
    assert len(numbered) == 5000 and {tuple(r) for r in numbered} == expected


def test_places_ascend_over_the_whole_table(spark):
    rows = spark.range(3000).select((F.col("id") * 31 % 1009).alias("value"))
    placed = stored_in_order(rows, ["value"], work_dir(spark, "test_ranking")).collect()
    values = [r.value for r in sorted(placed, key=lambda r: r.place)]
    assert values == sorted(values) and len({r.place for r in placed}) == 3000
    assert numbered_within(rows.limit(0), [], ["value"], work_dir(spark, "test_ranking")).count() == 0
