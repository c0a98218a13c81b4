"""Benchmark passages in training documents, found with an FM-index per shard of documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fencewatch.llm.fmindex import FmIndex
from fencewatch.llm.text import read_documents, rows, texts
from fencewatch.sources.tables import table_path

WINDOW = 10
SHARD_WORDS = 1_000_000
BLOCK_BYTES = 16 << 20

# Words are ASCII digits and letters and everything beyond ASCII; the rest separates them.
_LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
_FOLD = bytes(c if c in _LETTERS else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def words_of(raw: bytes | None) -> list[bytes]:
    return (raw or b"").translate(_FOLD).split()


@dataclass
class Phrases:
    """Distinct windows of benchmark items as rows of word codes, and the items that hold each."""

    codes: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def phrases(items: list[tuple[str | None, bytes | None]], window: int = WINDOW) -> Phrases:
    """All windows of ``window`` consecutive words; a shorter item is one window."""
    codes: dict[bytes, int] = {}
    holders: dict[tuple[int, ...], set[str]] = {}
    for item_id, text in items:
        coded = [codes.setdefault(word, len(codes) + 2) for word in words_of(text)]
        for start in range(max(1, len(coded) - window + 1) if coded else 0):
            held = holders.setdefault(tuple(coded[start : start + window]), set())
            if item_id is not None:
                held.add(item_id)
    rows = np.ones((len(holders), window), np.int64)
    for row, key in zip(rows, holders):
        row[: len(key)] = key
    return Phrases(codes, rows, np.array([len(key) for key in holders], np.int64), [sorted(x) for x in holders.values()])


def search_shard(docs: list[list[bytes]], wanted: Phrases) -> list[tuple[list[list[int]], list[str]]]:
    """For each document, merged spans [first word, word after the last] that windows cover, and the items found.

    Only stretches of benchmark words at least as long as the shortest window
    can hold an occurrence, so only those are indexed.
    """
    get = wanted.codes.get
    starts = np.cumsum([0] + [len(words) + 1 for words in docs])
    text = np.array([code for words in docs for code in [*(get(word, 1) for word in words), 1]], np.int64)
    out: list[tuple[list[list[int]], list[str]]] = [([], []) for _ in docs]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], text > 1, [0]])))
    begin, end = edges[::2], edges[1::2]
    long_enough = end - begin >= wanted.lengths.min(initial=1 << 40)
    begin, end = begin[long_enough], end[long_enough] + 1  # with the separator behind
    if not len(begin):
        return out
    lengths = end - begin
    place = np.arange(lengths.sum()) + np.repeat(begin - np.cumsum(lengths) + lengths, lengths)
    which, at = FmIndex(text[place]).search(wanted.windows, wanted.lengths)
    at = place[at]
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + wanted.lengths[which], -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change) > 0]).astype(np.int8)))
    for first, after in edges.reshape(-1, 2):
        doc = int(np.searchsorted(starts, first, "right")) - 1
        out[doc][0].append([int(first - starts[doc]), int(after - starts[doc])])
    in_doc = np.searchsorted(starts, at, "right") - 1
    for doc, window in np.unique(np.stack([in_doc, which]), axis=1).T:
        out[doc][1].extend(wanted.items[window])
    return [(spans, sorted(set(items))) for spans, items in out]


def merge_spans(spans: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for first, after in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], after)
        else:
            merged.append([first, after])
    return merged


def _shards(batch: pa.RecordBatch) -> Iterator[list[list[bytes]]]:
    shard, size = [], 0
    for (text,) in rows([batch], "text"):
        shard.append(words_of(text.encode() if isinstance(text, str) else text))
        size += len(shard[-1])
        if size >= SHARD_WORDS:
            yield shard
            shard, size = [], 0
    yield shard


def _free_name(df: DataFrame, name: str) -> str:
    while name in df.columns:
        name += "_"
    return name


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> tuple[DataFrame, str]:
    """``docs`` with one more column, and its name: n_words, spans and items of each text.

    A document word is covered where any window of a benchmark item occurs:
    ``window`` consecutive words, or all words of a shorter item.  Items
    without words match nothing; items without an id cover words but are not
    listed.  A NULL text has no words.  The benchmark is sent to the tasks in
    blocks of about ``BLOCK_BYTES`` of text, each searched in a pass of its
    own, so its size is not limited.
    """
    spark, name = docs.sparkSession, _free_name(docs, "passages")
    items = benchmark.where(F.col("text").isNotNull()).select(
        F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").cast("binary").alias("text")
    )
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    schema = T.StructType([*docs.schema.fields, T.StructField(name, FOUND)])
    kind = pa.struct(
        [("n_words", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string()))]
    )

    def search(wanted):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [
                    {"n_words": len(words), "spans": spans, "items": held}
                    for shard in _shards(batch)
                    for words, (spans, held) in zip(shard, search_shard(shard, wanted.value))
                ]
                if name in batch.schema.names:
                    for now, before in zip(found, batch.column(name).to_pylist()):
                        now["spans"] = merge_spans(now["spans"] + before["spans"])
                        now["items"] = sorted({*now["items"], *before["items"]})
                    batch = batch.drop_columns([name])
                yield batch.append_column(name, pa.array(found, kind))

        return run

    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        wanted = phrases([(row.item_id, bytes(row.text)) for row in part.collect()], window)
        docs = docs.mapInArrow(search(spark.sparkContext.broadcast(wanted)), schema)
    return docs, name


def cut_words(text: str, spans: list[list[int]]) -> str:
    """The text without the given spans of words."""
    raw = text.encode()
    words = [match.span() for match in _WORD.finditer(raw)]
    kept, at = [], 0
    for first, after in spans:
        kept.append(raw[at : words[first][0]])
        at = words[after - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The same documents and columns, benchmark passages cut from text and n_chars set to what is left.

    Documents that hold no passage are returned as they are.
    """

    @F.arrow_udf("string")
    def cut(text: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([cut_words(a.as_py(), b.as_py()) for a, b in zip(text, spans)], pa.string())

    found, name = find_passages(docs, benchmark, window)
    hit = F.size(F.col(name)["spans"]) > 0
    clean = found.where(~hit).select(*docs.columns)
    cleaned = found.where(hit).withColumn("text", cut("text", F.col(name)["spans"]))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(kind))
    return clean.unionByName(cleaned.select(*docs.columns))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and in which items."""
    found, name = find_passages(texts(read_documents(spark, root)), spark.read.parquet(table_path(root, "benchmark")))
    covered = F.aggregate(F.col(name)["spans"], F.lit(0).cast("long"), lambda sum_, span: sum_ + span[1] - span[0])
    items = F.col(name)["items"]
    return found.select(
        "doc_id",
        F.col(name)["n_words"].alias("n_words"),
        covered.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (covered > 0).alias("contaminated"),
    )
