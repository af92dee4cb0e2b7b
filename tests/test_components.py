"""Connected components: long chains, wide stars, odd links and no links."""

from thermograph.operators.components import connected_components


def found(spark, links):
    df = spark.createDataFrame(links, "a long, b long")
    return {r.node: r.component for r in connected_components(df).collect()}


def test_long_chain_and_star(spark):
    chain = [(k, k + 1) for k in range(100, 300)]
    star = [(7, k) for k in range(1000, 1200)]
    assert found(spark, chain + star) == {k + 1: 100 for k in range(100, 300)} | {k: 7 for k in range(1000, 1200)}


def test_repeats_self_links_and_nulls(spark):
    assert found(spark, [(3, 2), (2, 3), (2, 1), (5, 5), (None, 4), (9, 8)]) == {2: 1, 3: 1, 9: 8}
    assert found(spark, []) == {}
