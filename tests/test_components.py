import random

from arenastat.operators.components import connected_components


def components(spark, links):
    rows = connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()
    return {r.node: r.component for r in rows}


def test_long_chain_in_random_order_is_one_component(spark):
    ids = random.Random(3).sample(range(1000), 300)
    assert set(components(spark, list(zip(ids, ids[1:]))).values()) == {min(ids)}


def test_repeated_reversed_null_and_self_links(spark):
    got = components(spark, [(5, 2), (2, 5), (5, 2), (9, 9), (None, 4), (7, 8), (8, 2)])
    assert got == {2: 2, 5: 2, 7: 2, 8: 2, 9: 9}


def test_no_links(spark):
    assert components(spark, []) == {}
