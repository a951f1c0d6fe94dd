"""Connected components: long chains, stars and self-links."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakestrata.operators.components import connected_components


def test_long_chain_is_one_component(spark):
    links = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    out = connected_components(links)
    assert out.count() == 3001
    assert [tuple(r) for r in out.select("component").distinct().collect()] == [(0,)]


def test_separate_groups_and_self_links(spark):
    links = spark.createDataFrame([(5, 9), (9, 7), (1, 1), (2, 3), (3, 2), (2, 3)], "a long, b long")
    got = {tuple(r) for r in connected_components(links).collect()}
    assert got == {(5, 5), (7, 5), (9, 5), (2, 2), (3, 2)}
