"""Connected components against a plain union of sets."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playmart.operators.components import connected_components


def plain(edges):
    group = {}
    for a, b in edges:
        if a is None or b is None:
            continue
        joined = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(joined, joined))
    return {node: min(members) for node, members in group.items()}


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.none() | st.integers(0, 25), st.integers(0, 25)), max_size=25))
def test_equals_union_of_sets(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b")
    assert dict(map(tuple, found.collect())) == plain(edges)


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(3000).selectExpr("(id * 7919) % 3001 AS a", "((id + 1) * 7919) % 3001 AS b")
    found = connected_components(chain, "a", "b")
    assert found.count() == 3001 and found.where("component != 0").count() == 0
