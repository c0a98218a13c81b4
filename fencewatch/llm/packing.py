"""Arrays of 64-bit hashes as compact binary values, for tasks that exchange many of them.

A task that asks for something about each of its distinct hashes sends them in
sorted order, cut by shard; the answers come back in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import SparkSession


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers with their equal-order bytes side by side, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, np.uint8).reshape(8, -1).T.copy().view("<u8").reshape(-1)


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(raw: bytes) -> np.ndarray:
    return np.cumsum(unpack(raw), dtype=np.uint64)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and for each key its place among them."""
    order = np.argsort(keys)
    fresh = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(fresh) - 1
    return keys[order][fresh], place


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Equal ranges of the 64-bit numbers, so that sorted keys have sorted shards."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)


@contextmanager
def few_rows_at_once(spark: SparkSession, most: int = 2) -> Iterator[None]:
    """Within this block, Python tasks receive at most ``most`` rows together: for rows of several megabytes."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)
