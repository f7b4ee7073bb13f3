"""Jobs on listeners and adverts equal their SQL, on regular and odd tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from playmart.operators.ranking import running_totals
from playmart.plans import adverts
from playmart.session import work_dir
from playmart.sources import tables
from tests.helpers import data_dir


def test_running_totals_over_many_parts(spark):
    rows = spark.range(1, 2001).select((F.col("id") * 7 % 2003).alias("k"), (F.col("id") % 5).alias("n"))
    total, expected = 0, {}
    for k, n in sorted(map(tuple, rows.collect())):
        total += n
        expected[k] = (n, total)
    got = running_totals(rows.repartition(6), "k", ["n"], work_dir(spark, "test_totals")).collect()
    assert {r.k: (r.n, r.n_so_far) for r in got} == expected and {r.n_in_all for r in got} == {total}
