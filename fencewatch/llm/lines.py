"""Removal of lines that earlier documents already hold.

Documents come in batches.  What earlier batches held is kept as sorted runs
of line hashes with the document that held each first.  A batch is merged
against the runs, and the lines that none of them knows become a run of their
own.  When a level has ``fanout`` runs they are merged into one of the next
level, so the number of runs stays logarithmic in the number of batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencewatch.llm.text import read_documents, rows, texts
from fencewatch.sources.tables import run_folder, write_version

MIN_CHARS = 10


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a lower-cased line without white space at its ends; None for a short line."""
    line = line.strip()
    if len(line) < min_chars or not line.isascii() and len(line.decode(errors="replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, key): the distinct line hashes of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in rows([batch], "doc_id", "text"):
                own = {line_key(line, min_chars) for line in (text or b"").lower().split(b"\n")} - {None}
                ids += [doc_id] * len(own)
                keys += own
            yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "key": pa.array(keys, pa.binary())})

    return texts(docs).mapInArrow(run, "doc_id long, key binary")


class LineRuns:
    """Line hashes of all batches so far, in levels of sorted runs (key, owner)."""

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.spark, self.fanout = spark, fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> DataFrame:
        """(key, owner) of the lines of a batch that more than one document holds.

        ``lines`` has (doc_id, key).  The owner is the document of the earliest
        batch that holds the line, the smallest doc_id within that batch.
        """
        merged = lines.groupBy("key").agg(
            F.min("doc_id").alias("first"), (F.min("doc_id") != F.max("doc_id")).alias("shared")
        )
        merged = merged.withColumn("known", F.lit(None).cast("long"))
        for run in (run for level in self.levels for run in level):
            merged = merged.join(run, "key", "left").select(
                "key", "first", "shared", F.coalesce("known", "owner").alias("known")
            )
        merged = write_version(merged.sortWithinPartitions("key"), run_folder(self.spark, "line_batches"))
        self._push(0, merged.where("known IS NULL").select("key", F.col("first").alias("owner")))
        return merged.where("shared OR known IS NOT NULL").select("key", F.coalesce("known", "first").alias("owner"))

    def _push(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            # No key is in two runs, so merging them is a sorted union.
            merged = reduce(DataFrame.unionByName, self.levels[level])
            merged = merged.repartition("key").sortWithinPartitions("key")
            self.levels[level] = []
            self._push(level + 1, write_version(merged, run_folder(self.spark, "line_runs")))


def _ranges(docs: DataFrame, batches: int) -> list:
    """Conditions that cut the documents into ranges of doc_id of about equal row counts."""
    cuts = docs.select(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0]
    cuts = sorted(set(cuts or []))
    lows, highs = [None, *cuts], [*cuts, None]
    doc_id = F.col("doc_id")
    return [
        (F.lit(True) if low is None else doc_id > low) & (F.lit(True) if high is None else doc_id <= high)
        for low, high in zip(lows, highs)
    ]


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, batches: int = 4) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped): texts without the lines that another document holds first.

    Lines are compared without white space at their ends and without ASCII
    case.  A line of at least ``min_chars`` characters stays only in the
    document with the smallest doc_id that holds it, there as often as it
    occurs; shorter lines always stay.  A NULL or empty text is one empty line.
    Repeated rows of a document count as that document.
    """
    spark = docs.sparkSession
    runs, drops = LineRuns(spark), []
    for in_range in _ranges(docs, batches):
        lines = write_version(line_keys(docs.where(in_range), min_chars), run_folder(spark, "line_keys"))
        drops.append(lines.join(runs.add(lines), "key").where("doc_id != owner").select("doc_id", "key"))
    per_doc = reduce(DataFrame.unionByName, drops).groupBy("doc_id").agg(F.collect_set("key").alias("drop"))

    def cut(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            kept_texts, n_lines, n_dropped = [], [], []
            for text, drop in rows([batch], "text", "drop"):
                lines, drop = (text or b"").split(b"\n"), set(drop or ())
                kept = [line for line in lines if line_key(line.lower(), min_chars) not in drop] if drop else lines
                kept_texts.append(b"\n".join(kept))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "text": pa.array(kept_texts, pa.binary()).cast(pa.string()),
                    "n_lines": pa.array(n_lines, pa.int64()),
                    "n_dropped": pa.array(n_dropped, pa.int64()),
                }
            )

    return texts(docs).join(per_doc, "doc_id", "left").mapInArrow(
        cut, "doc_id long, text string, n_lines long, n_dropped long"
    )


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Lines before and dropped, and a digest of what is kept, for every document."""
    return drop_repeated_lines(read_documents(spark, root)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
