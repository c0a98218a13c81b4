"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fencewatch.llm.text import read_documents
from fencewatch.sources.tables import run_folder, write_version

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    Sources in code point order, NULL last, take the weights in turn and share
    the total size by them.  No target exceeds ``max_copies`` times its
    source's size; what is cut off goes to the others by weight.  That ends
    where every target is min(cap, level * weight) for one common level, found
    by filling the sources in the order in which they reach their caps.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1))
        .withColumn("cap", (max_copies * F.col("source_size")).cast("double"))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("before", F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()))
        .withColumn("level_here", (F.col("total") - F.col("before")) / F.col("open_weight"))
        .withColumn("level", F.max(F.when(F.col("level_here") <= F.col("full_at"), F.col("level_here"))).over(Window.partitionBy()))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 42
) -> DataFrame:
    """(doc_id, size, source_size, target, copies): how often the mix takes each document.

    A document's size is its number of white-space separated words (NULL: 0).
    Every document of a source expects target / source_size copies.  Adding
    these up in order of size, from one random offset per source, a document is
    taken once for each whole number its step crosses: its copies differ from
    the expected number by less than one, and documents of every size are
    taken evenly, which keeps the words taken near the target.

    The running position of a document is its place in its sorted partition
    plus what earlier partitions hold of its source, so a source with any share
    of the rows is spread over tasks.  Rows without doc_id are left out;
    repeated rows count each.  The offsets depend only on ``seed`` and source.
    """
    spark = docs.sparkSession
    sized = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    )
    order = ["source", "size", "doc_id"]
    sized = write_version(sized, run_folder(spark, "document_sizes"))
    placed = write_version(
        sized.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
        run_folder(spark, "document_places"),
    ).withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("part", "source").agg(
        F.min("place").alias("first"), F.count("*").alias("n"), F.sum("size").alias("size")
    )
    parts = write_version(parts, run_folder(spark, "source_parts"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    steps = (
        parts.withColumn("ahead", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first"))
        .select("part", F.col("source").alias("from_source"), "ahead")
        .join(targets, F.col("from_source").eqNullSafe(F.col("source")))
        .select(
            "part",
            "from_source",
            "ahead",
            "source_size",
            F.coalesce("target", F.lit(0.0)).alias("target"),
            F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("step"),
            # A multiple of 2^-20, so that sums with whole steps stay exact.
            (F.pmod(F.xxhash64("from_source", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)).alias("offset"),
        )
    )
    steps = steps.withColumnRenamed("part", "in_part")
    position = F.col("place") + F.col("ahead")
    return placed.join(
        steps, (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("from_source"))
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (
            F.floor(F.col("step") * (position + 1) + F.col("offset")) - F.floor(F.col("step") * position + F.col("offset"))
        ).cast("long").alias("copies"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document when its sources are mixed to weights 5, 2, 1 in turn."""
    return mix_sources(read_documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
