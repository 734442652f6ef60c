"""Connected components of a link table, in few rounds and without hot tasks.

The large-star/small-star method: each round points a node's larger neighbours
at its smallest one, then does the same for its smaller neighbours. Minimums are
combined before the shuffle and joined back, so a node with very many links is
never gathered in one task. Each round is written to the shared work folder;
a lost executor repeats only its part of the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import run_folder


def _state(links: DataFrame) -> tuple:
    """Count and order-free checksum of a link table."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node that has a link, root being the component's smallest node.

    ``links`` has two columns of one orderable type; direction, repeats and
    links of a node to itself don't matter. Smallest nodes have no row.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    a, b = (F.col(c) for c in links.columns)
    star = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    star.write.parquet(f"{folder}/0")
    star, before, n = spark.read.parquet(f"{folder}/0"), None, 0
    while (now := _state(star)) != before and now[0]:
        before, n = now, n + 1
        both = star.union(star.select("root", "node")).toDF("at", "near")
        least = both.groupBy("at").agg(F.min("near").alias("low"))
        large = (
            both.where("near > at").join(least, "at")
            .select(F.col("near").alias("node"), F.least("at", "low").alias("root")).distinct()
        )
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        small.union(lowest.select("node", F.col("low").alias("root"))).distinct().write.parquet(f"{folder}/{n}")
        star = spark.read.parquet(f"{folder}/{n}")
    return star
