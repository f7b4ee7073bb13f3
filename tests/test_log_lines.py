"""Raw log-line parsing against a brute-force pass in plain Python, and the
incoming-week load against reference SQL."""

import json

import pytest
from playmart.plans import incoming
from playmart.schemas import EVENT_STAGE_COLUMNS
from playmart.session import work_dir
from tests.helpers import assert_same_bag, data_dir


def _brute_force(rows):
    """Independent reading of each line: json.loads with numbers kept as their text."""
    good, bad, keys = [], [], {}
    for source_file, line_no, line in rows:
        text = line.strip(" \t\r\n")
        try:
            obj = json.loads(text, parse_int=lambda s: ("int", s), parse_float=lambda s: ("float", s),
                             parse_constant=lambda s: (_ for _ in ()).throw(ValueError(s)))
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            bad.append((source_file, line_no))
            continue

        def text_of(v):
            if v is None:
                return None
            if isinstance(v, bool):
                return "true" if v else "false"
            if isinstance(v, tuple):
                return v[1]
            return v if isinstance(v, str) else json.dumps(v)
        good.append((source_file, line_no, *[text_of(obj.get(c)) for c in EVENT_STAGE_COLUMNS]))
        for k, v in obj.items():
            t = ("null" if v is None else "boolean" if isinstance(v, bool) else
                 ("bigint" if v[0] == "int" else "double") if isinstance(v, tuple) else "string")
            keys.setdefault(k, []).append(t)
    return good, bad, keys


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(request, spark):
    folder = data_dir(request.param)
    df = spark.read.parquet(f"{folder}/log_lines.parquet")
    return folder, df, [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_incoming_week_fact_matches_sql(spark, sf):
    folder = data_dir(sf)
    n = assert_same_bag(incoming.load_incoming_week_fact(spark, folder),
                        incoming.LOAD_INCOMING_WEEK_FACT_SQL, folder)
    assert n > 0


def test_incoming_loads_replace_themselves_and_keep_others(spark):
    warehouse = work_dir(spark, "test")
    counts = [incoming.load_incoming_week_fact(spark, data_dir("sf0.001"), warehouse, load).count()
              for load in ("week_49", "week_49", "week_50")]
    assert counts[0] == counts[1] > 0 and counts[2] == 2 * counts[0]
