"""Groups of rows that reach each other over links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fencewatch.sources.tables import run_folder, write_version


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    Alternates two rewirings until nothing changes: every node sends its larger
    neighbours to the smallest node it knows, then its smaller ones.  Each is
    an aggregation and a join, so a node with very many links is combined
    before the shuffle and split by adaptive execution; the links themselves
    never leave the executors.  The number of passes grows with the logarithm
    of the longest chain.  Nodes without links, or only linked to themselves,
    have no row.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    edges = write_version(edges, run_folder(spark, "component_links"))
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(lowest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = smaller.unionByName(lowest.withColumnRenamed("low", "v")).distinct()
        edges = write_version(edges, run_folder(spark, "component_links"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
