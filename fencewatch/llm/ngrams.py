"""Scoring texts with an interpolated bigram model of the corpus.

The probability of a word after another mixes three estimates: how often the
pair occurs among the context's occurrences, how often the word occurs at all,
and a uniform share for each known word and one unknown.  The mixture weights
depend on how frequent the context is.  They are learned by deleted
interpolation: every training document is scored by the counts of all others,
and expectation-maximisation finds the weights that score them best.

Counts cover the whole corpus and are never brought together: documents are
packed into chunks, each chunk asks the shards of the n-gram table for the
totals of its distinct words and pairs, and gets them back in the same order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencewatch.llm.packing import distinct, few_rows_at_once, pack, pack_sorted, shard_of, unpack, unpack_sorted
from fencewatch.llm.text import fold_of, read_documents, rows, texts
from fencewatch.sources.tables import run_folder, write_version

CHUNK_BYTES = 8 << 20
END = 0x9E3779B97F4A7C15  # stands for the end of a text, which is also the context of the next one's first word
BUCKETS = 40
STEPS_PER_OCTAVE = 2
CHUNK = "chunk long, doc_ids binary, sizes binary, train binary, codes binary, words binary"
REPLY = "chunk long, kind int, shard int, totals binary, n_distinct long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def pair_keys(words: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A hash for each word together with the one before; the first follows an end."""
    after = words[codes]
    before = np.concatenate([[np.uint64(END)], after[:-1]])
    mixed = (before ^ (before >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + after
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def _pack_chunk(number: int, docs: list[tuple[int, bool, bytes]]) -> pa.RecordBatch:
    end, tokens, sizes = b"\n", [], []  # no word is a line break
    for _, _, text in docs:
        before = len(tokens)
        tokens += text.lower().split()
        tokens.append(end)
        sizes.append(len(tokens) - before)
    coded = pa.array(tokens, pa.binary()).dictionary_encode()
    hashes = [END if word == end else xxhash.xxh64_intdigest(word) for word in coded.dictionary.to_pylist()]
    words, place = distinct(np.array(hashes, np.uint64))
    values = {
        "doc_ids": np.array([doc_id for doc_id, _, _ in docs], np.int64).tobytes(),
        "sizes": np.array(sizes, np.int64).tobytes(),
        "train": np.array([train for _, train, _ in docs], bool).tobytes(),
        "codes": place[coded.indices.to_numpy()].astype("<i4").tobytes(),
        "words": pack_sorted(words),
    }
    return pa.record_batch({"chunk": [number]} | {name: pa.array([raw], pa.binary()) for name, raw in values.items()})


def _chunks(chunk_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, docs, size = TaskContext.get().partitionId() << 32, [], 0
        for doc_id, train, text in rows(batches, "doc_id", "train", "text"):
            docs.append((doc_id, train, text or b""))
            size += len(docs[-1][2])
            if size >= chunk_bytes:
                yield _pack_chunk(number, docs)
                number, docs, size = number + 1, [], 0
        if docs:
            yield _pack_chunk(number, docs)

    return run


class Chunk:
    """The tokens of some documents with the distinct words and pairs among them."""

    def __init__(self, row: dict):
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        self.sizes = np.frombuffer(row["sizes"], np.int64)
        self.train = np.frombuffer(row["train"], bool)
        self.codes = np.frombuffer(row["codes"], "<i4")
        self.words = unpack_sorted(row["words"])
        self.pairs, self.pair_codes = distinct(pair_keys(self.words, self.codes))
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.before = np.concatenate([[np.searchsorted(self.words, np.uint64(END))], self.codes[:-1]])

    def requests(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(kind, keys, occurrences in training texts) of words, kind 0, and pairs, kind 1."""
        trained = self.train[self.doc]
        yield 0, self.words, np.bincount(self.codes[trained], minlength=len(self.words))
        yield 1, self.pairs, np.bincount(self.pair_codes[trained], minlength=len(self.pairs))

    def read_replies(self, replies: pa.Table) -> None:
        """Totals over all training texts of this chunk's words and pairs."""
        found = sorted(zip(*(replies[name].to_pylist() for name in ("kind", "shard", "totals"))))
        self.word_totals, self.pair_totals = (
            np.concatenate([unpack(raw) for kind, _, raw in found if kind == wanted]).astype(np.int64) for wanted in (0, 1)
        )


def _requests(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for kind, keys, counts in Chunk(row).requests():
                    shard = shard_of(keys, shards)
                    cuts = np.flatnonzero(np.diff(shard)) + 1
                    parts = list(zip(np.split(keys, cuts), np.split(counts, cuts)))
                    yield pa.record_batch(
                        {
                            "chunk": pa.array([row["chunk"]] * len(parts), pa.int64()),
                            "kind": pa.array([kind] * len(parts), pa.int32()),
                            "shard": pa.array(shard[np.concatenate([[0], cuts])].astype(np.int32)),
                            "keys": pa.array([pack_sorted(part) for part, _ in parts], pa.binary()),
                            "counts": pa.array([pack(own) for _, own in parts], pa.binary()),
                        }
                    )

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """Add up one shard's counts over all chunks and answer each chunk in its own order."""
    keys = [unpack_sorted(raw) for raw in asked["keys"].to_pylist()]
    counts = np.concatenate([unpack(raw) for raw in asked["counts"].to_pylist()])
    known, place = distinct(np.concatenate(keys))
    totals = np.bincount(place, weights=counts, minlength=len(known)).astype(np.int64)
    answers = np.split(totals[place], np.cumsum([len(own) for own in keys])[:-1])
    n_distinct = np.zeros(len(keys), np.int64)
    n_distinct[0] = np.count_nonzero(totals)
    return pa.table(
        {
            "chunk": asked["chunk"],
            "kind": asked["kind"],
            "shard": asked["shard"],
            "totals": pa.array([pack(own) for own in answers], pa.binary()),
            "n_distinct": n_distinct,
        }
    )


def _bucket(context_totals: np.ndarray) -> np.ndarray:
    """0 for a context never seen, then one bucket for each doubling of its frequency."""
    return np.minimum(np.frexp(context_totals.astype(float))[1], BUCKETS - 1)


def _share(part: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
    return np.divide(part, whole, out=np.zeros(len(part)), where=np.broadcast_to(np.greater(whole, 0), len(part)))


def _held_out(n_train: int, n_words: int):
    """For each training document, its words' estimates from all other documents, as counts per rounded estimates."""

    def run(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        own = Chunk(chunk.to_pylist()[0])
        own.read_replies(replies)

        def elsewhere(codes: np.ndarray, totals: np.ndarray) -> np.ndarray:
            """Totals without the occurrences in the token's own document."""
            keys, place = distinct((own.doc.astype(np.uint64) << np.uint64(32)) | codes.astype(np.uint64))
            return totals[codes] - np.bincount(place, minlength=len(keys))[place]

        words = elsewhere(own.codes, own.word_totals)
        pairs = elsewhere(own.pair_codes, own.pair_totals)
        starts = np.cumsum(own.sizes) - own.sizes
        contexts = np.concatenate([[0], words[:-1]])
        contexts[starts] = own.word_totals[own.before[0]] - 1
        seen = own.train[own.doc]
        ratios = [
            _share(pairs, contexts)[seen] * (n_words + 1),
            _share(words, n_train - own.sizes[own.doc])[seen] * (n_words + 1),
        ]
        cell = _bucket(contexts[seen])
        for ratio in ratios:
            with np.errstate(divide="ignore"):
                level = np.clip(np.round(np.log2(ratio) * STEPS_PER_OCTAVE) + 500, 1, 999)
            cell = cell * 1000 + np.where(ratio > 0, level, 0).astype(np.int64)
        cells, counts = np.unique(cell, return_counts=True)
        return pa.table({"cell": cells.astype(np.int64), "n": counts.astype(np.int64)})

    return run


def mixture_weights(cells: np.ndarray, counts: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights of the pair, word and uniform estimates for each bucket of context frequency.

    ``cells`` holds a bucket and the two rounded ratios to the uniform
    estimate, as written by the held-out step.  Buckets without held-out words
    use the weights of all buckets together.  No estimate gets weight zero, but
    for pairs after a context never seen.
    """
    bucket = cells // 1_000_000
    levels = np.stack([cells // 1000 % 1000, cells % 1000], axis=1)
    estimates = np.column_stack([np.where(levels > 0, 2.0 ** ((levels - 500) / STEPS_PER_OCTAVE), 0), np.ones(len(cells))])

    def learn(estimates: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        for _ in range(rounds if len(counts) else 0):
            parts = estimates * weights
            parts *= (counts / parts.sum(axis=1))[:, None]
            weights = parts.sum(axis=0) / counts.sum()
        return weights

    pooled = learn(estimates, counts, np.full(3, 1 / 3))
    weights = np.array([learn(estimates[bucket == b], counts[bucket == b], pooled) for b in range(BUCKETS)]) + 1e-6
    weights[0, 0] = 0
    return weights / weights.sum(axis=1, keepdims=True)


def _score(n_train: int, n_words: int, weights: np.ndarray):
    def run(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        own = Chunk(chunk.to_pylist()[0])
        own.read_replies(replies)
        words, contexts = own.word_totals[own.codes], own.word_totals[own.before]
        mix = weights[_bucket(contexts)]
        chance = (
            mix[:, 0] * _share(own.pair_totals[own.pair_codes], contexts)
            + mix[:, 1] * _share(words, n_train)
            + mix[:, 2] / (n_words + 1)
        )
        base = np.log10((words + 0.5) / (n_train + 0.5 * (n_words + 1)))
        starts = np.cumsum(own.sizes) - own.sizes
        return pa.table(
            {
                "doc_id": own.doc_ids,
                "held_out": pa.array(~own.train),
                "n_tokens": own.sizes,
                "n_known": np.add.reduceat((words > 0).astype(np.int64), starts),
                "base_score": np.add.reduceat(base, starts),
                "score": np.add.reduceat(np.log10(chance), starts),
            }
        )

    return run


def score_texts(docs: DataFrame, held_out_fold: int = 1, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every whole text.

    Training uses the documents outside ``held_out_fold`` of five folds by
    doc_id.  Tokens are the lower-cased words and one end per text, so a NULL
    or empty text has one token.  ``score`` is the model's log10 probability of
    the text and ``base_score`` that of word counts alone with half a count
    added to each; ``n_known`` counts tokens that training has seen.
    Repeated rows count, and are scored, each.  Without training texts every
    word is equally unlikely.
    """
    spark = docs.sparkSession
    table = f"text_chunks_{uuid.uuid4().hex}"
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    marked = texts(docs).withColumn("train", fold_of(F.col("doc_id")) != held_out_fold)
    (
        marked.select("doc_id", "train", "text").mapInArrow(_chunks(chunk_bytes), CHUNK)
        .write.bucketBy(shards, "chunk").option("path", run_folder(spark, "text_chunks")).option("compression", "zstd")
        .saveAsTable(table)
    )
    try:
        with few_rows_at_once(spark):
            chunks = spark.table(table)
            asked = chunks.mapInArrow(_requests(shards), "chunk long, kind int, shard int, keys binary, counts binary")
            replies = write_version(asked.groupBy("kind", "shard").applyInArrow(_answer, REPLY), run_folder(spark, "ngram_totals"))
            n_words = replies.where("kind = 0").agg(F.sum("n_distinct")).first()[0] or 0
            n_train = chunks.mapInArrow(_train_tokens, "n long").agg(F.sum("n")).first()[0] or 0
            together = chunks.groupBy("chunk").cogroup(replies.groupBy("chunk"))
            held_out = together.applyInArrow(_held_out(n_train, n_words), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
            weights = mixture_weights(held_out["cell"].to_numpy(), held_out["n"].to_numpy())
            scored = write_version(together.applyInArrow(_score(n_train, n_words, weights), SCORES), run_folder(spark, "text_scores"))
    finally:
        spark.sql(f"DROP TABLE {table}")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score"
    )


def _train_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for sizes, train in rows(batches, "sizes", "train"):
        yield pa.record_batch({"n": [int(np.frombuffer(sizes, np.int64)[np.frombuffer(train, bool)].sum())]})


def corpus_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with the model that four fifths of them teach."""
    return score_texts(read_documents(spark, root))
