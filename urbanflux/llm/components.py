"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflux.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two long columns ``a`` and ``b``. Large-star and small-star rounds
    alternate: the first hangs a node's larger neighbours on its smallest one, the second
    does so with the smaller neighbours, until every component is a star around its
    smallest node. Each round is written to the shared folder, so no plan grows with the
    number of rounds. Returns ``node, component``, one row per node that has a link to
    another; links from a node to itself and nulls are ignored.
    """
    links = written(links.where("a <> b")
                    .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        centre = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(centre, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = written(large, "large-star")
        centre = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(centre, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(centre.select("a", "m")).distinct())
        links = written(small, "small-star")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b"), F.col("b")).distinct())
        before = now
