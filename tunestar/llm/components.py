"""Connected components of a large graph of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id in ``links`` (a, b), as (id, component).

    Only ids that are not the smallest of their component get a row. Alternating large-star and
    small-star steps rewire each node to the lowest neighbour seen so far until every component
    is a star around its smallest id, which takes a number of rounds that grows with the
    logarithm of the component size. A round is two aggregations and two joins whose heavy keys
    Spark can split; only a row count and a checksum reach the driver.
    """
    links = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links = materialize(links.where("high <> low").distinct(), "links")
    before = None
    while (state := links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != before and state[0]:
        before = state
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(links.select("low", "high"))
        lowest = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = both.where("other > node").join(lowest, "node").select(F.col("other").alias("high"), F.col("m").alias("low"))
        large = large.distinct()
        parent = large.groupBy("high").agg(F.min("low").alias("m"))
        moved = large.join(parent, "high").where("low <> m").select(F.col("low").alias("high"), F.col("m").alias("low"))
        links = materialize(moved.unionAll(parent).distinct(), "links", instead_of=links)
    return links.select(F.col("high").alias("id"), F.col("low").alias("component"))
