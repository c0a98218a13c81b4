"""Reading documents and cutting their text into words, shared by the training-data operators.

Text travels to Python tasks as UTF-8 bytes: lower-casing and splitting bytes
touch only ASCII letters and ASCII white space, which is what these operators
define words by, and is several times faster than working on str.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fencewatch.sources.tables import table_path

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(root, "documents"))


def texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text as UTF-8 bytes); rows without an id are left out, other columns are ignored."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text")
    )


def fold_of(doc_id: Column, folds: int = 5) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def rows(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """The named columns of a stream of record batches, one row at a time."""
    for batch in batches:
        for row in zip(*(batch.column(name) for name in names)):
            yield tuple(value.as_py() for value in row)


def word_blocks(raw: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The white-space separated words of a text in lists that cover about ``size`` bytes each."""
    start = 0
    while start < len(raw):
        end = start + size
        if end < len(raw):
            space = _SPACE.search(raw, end)
            end = space.start() if space else len(raw)
        yield raw[start:end].split()
        start = end
