"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

To find all fingerprints within ``max_distance`` bits of each other without
comparing them pairwise, every fingerprint is sent to all points within half
that distance.  Two fingerprints within the full distance share such a point,
and no point can receive more fingerprints than the half-ball holds, so groups
stay small however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fencewatch.llm.text import read_documents, rows, texts, word_blocks
from fencewatch.operators.groups import connected_components
from fencewatch.sources.tables import run_folder, write_version

BITS = 64


def text_fingerprint(raw: bytes | None, shingle_words: int) -> int:
    """A bit is set where more than half of the shingles' hashes have it; 0 without words."""
    ones, total, tail = np.zeros(BITS, np.int64), 0, []
    for words in word_blocks((raw or b"").lower()):
        words = tail + words
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(shingle), 42)
            for shingle in zip(*(words[i:] for i in range(shingle_words)))
        ]
        tail = words[-(shingle_words - 1) :] if shingle_words > 1 else []
        if hashes:
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
            ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
            total += len(hashes)
    if not total and tail:
        return xxhash.xxh64_intdigest(b" ".join(tail), 42)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint): the 64-bit SimHash of each whole text over its word shingles.

    Words are separated by ASCII white space and compared without ASCII case.
    A text with fewer words than a shingle is one shingle; one without words,
    or NULL, has fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [text_fingerprint(text, shingle_words) for (text,) in rows([batch], "text")]
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "fingerprint": np.array(prints, np.uint64).view(np.int64)}
            )

    return texts(docs).mapInArrow(run, "doc_id long, fingerprint long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents grouped by chains of close fingerprints.

    ``component_id`` is the smallest doc_id of the group; a document like no
    other has its own.  ``max_distance`` must be even, so that the points
    shared by two fingerprints always lie within half of it from both.
    Repeated rows of one document keep one row each; an empty table gives an
    empty result.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be an even number of bits")
    prints = write_version(fingerprints(docs, shingle_words), run_folder(docs.sparkSession, "fingerprints"))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    flips = [sum(1 << i for i in flip) for n in range(max_distance // 2 + 1) for flip in combinations(range(BITS), n)]
    masks = F.array(*(F.lit(flip - (1 << BITS) if flip >> (BITS - 1) else flip) for flip in flips))
    balls = nodes.select("node", "fingerprint", F.explode(masks).alias("mask")).select(
        "node", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("point")
    )
    # All fingerprints at one point are within max_distance of each other, so
    # linking each to the one before it links them all.
    at_point = Window.partitionBy("point").orderBy("node")
    links = (
        balls.select(
            "node",
            F.lag("node").over(at_point).alias("other"),
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.lag("fingerprint").over(at_point))).alias("distance"),
        )
        .where(F.col("distance") <= max_distance)
        .select("node", "other")
    )
    groups = nodes.join(connected_components(links, "node", "other"), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose fingerprints over 3-word shingles chain at 2 or fewer differing bits."""
    return near_duplicates(read_documents(spark, root)).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
