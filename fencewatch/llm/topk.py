"""Exact top-k search by inner product with MaxScore.

Every dimension of a vector is a term, whose postings are the candidates with
a value other than zero there.  For a query, each term has a bound on what it
can add.  The terms with the smallest bounds that together cannot reach the
k-th best score found so far are non-essential: a candidate in none of the
other postings cannot win.  So candidates are gathered from the postings of the
essential terms, and the non-essential ones are only probed for a candidate
while it can still reach the k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fencewatch.sources.tables import run_folder, table_path, write_version

QUERY_BLOCK = 4096
SHARD_ROWS = 8192


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros, longer ones cut to ``width``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    width = int(lengths.max(initial=0)) if width is None else width
    out = np.zeros((len(lengths), width))
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    row, values = np.repeat(np.arange(len(lengths)), lengths), vectors.flatten().to_numpy()
    out[row[within < width], within[within < width]] = values[within < width]
    return out


def _merge(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    best = np.lexsort((ids, -scores))[:k]
    return scores[best], ids[best]


class Shard:
    """Candidates with a row of values per term, and the bounds and postings of each term."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.low, self.high = values.min(axis=1, initial=0), values.max(axis=1, initial=0)
        self.postings = [np.flatnonzero(row) for row in values]

    def split(self, query: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Terms with the widest bounds first, how many of them are essential, and what the terms from each on can add."""
        most = np.maximum(query * self.low, query * self.high)
        terms = np.argsort(-most, kind="stable")
        rest = np.append(np.cumsum(most[terms][::-1])[::-1], 0.0)
        return terms, np.count_nonzero(rest >= threshold), rest

    def candidates(self, essential: np.ndarray) -> np.ndarray:
        """The rows in the postings of any essential term."""
        found = [self.postings[term] for term in essential]
        longest = max(found, key=len, default=np.empty(0, np.int64))
        return longest if len(longest) == len(self.ids) else np.unique(np.concatenate([longest, *found]))


def shard_top_k(
    query: np.ndarray, own_id: int, shard: Shard, best: tuple[np.ndarray, np.ndarray], k: int, step: int = 16
) -> tuple[np.ndarray, np.ndarray]:
    """The best k of ``best`` and the candidates of one shard."""
    threshold = best[0][-1] if len(best[0]) == k else -np.inf
    terms, essential, rest = shard.split(query, threshold)
    if threshold > 0:
        alive = shard.candidates(terms[:essential])
    else:  # a candidate without any value scores 0, which is enough
        alive = np.arange(len(shard.ids))
    alive = alive[shard.ids[alive] != own_id]
    scores = np.zeros(len(alive))
    for at in range(0, len(terms), step):
        now = terms[at : at + step]
        whole = len(alive) > len(shard.ids) // 2
        scores = scores + ((query[now] @ shard.values[now])[alive] if whole else query[now] @ shard.values[np.ix_(now, alive)])
        competitive = scores + rest[min(at + step, len(terms))] >= threshold
        alive, scores = alive[competitive], scores[competitive]
        if not len(alive):
            return best
    if len(scores) > k:  # ties at the k-th score stay, for the smaller id
        enough = scores >= np.partition(scores, -k)[-k]
        alive, scores = alive[enough], scores[enough]
    return _merge(np.concatenate([best[0], scores]), np.concatenate([best[1], shard.ids[alive]]), k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, query_block: int = QUERY_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best other vectors by inner product.

    ``vectors`` has vec_id and ``vector``, an array of doubles holding whole
    numbers; ``is_query`` picks the queries among its rows.  Ties go to the
    smaller vec_id.  Vectors of unequal length are compared as if filled up
    with zeros.  Queries are taken in blocks of about ``query_block``, each sent
    to every shard of candidates, and a block's result is written before the
    next is fetched, so the driver holds one block.
    """
    spark = vectors.sparkSession
    queries = vectors.where(is_query)
    blocks = -(-queries.count() // query_block)
    block_of = F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1)))

    def search(asked: pa.Table):
        wanted = asked["vector"].combine_chunks()
        query_ids = asked["vec_id"].to_numpy()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            questions = _matrix(wanted)
            best = [(np.empty(0), np.empty(0, np.int64))] * len(questions)
            for batch in batches:
                for start in range(0, len(batch), SHARD_ROWS):
                    part = batch.slice(start, SHARD_ROWS)
                    values = np.ascontiguousarray(_matrix(part.column("vector"), questions.shape[1]).T)
                    shard = Shard(part.column("vec_id").to_numpy(), values)
                    best = [shard_top_k(query, own, shard, known, k) for query, own, known in zip(questions, query_ids, best)]
            sizes = [len(scores) for scores, _ in best]
            if sum(sizes):
                yield pa.record_batch(
                    {
                        "query_id": np.repeat(query_ids, sizes),
                        "vec_id": np.concatenate([ids for _, ids in best]),
                        "score": np.concatenate([scores for scores, _ in best]).astype(np.int64),
                    }
                )

        return vectors.select("vec_id", "vector").mapInArrow(run, "query_id long, vec_id long, score long")

    folder = run_folder(spark, "top_k")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for i in range(blocks):
        found = search(queries.where(block_of == i).select("vec_id", "vector").toArrow())
        ranked = found.withColumn("rank", F.row_number().over(by_score).cast("int")).where(F.col("rank") <= k)
        write_version(ranked.select("query_id", "rank", "vec_id", "score"), f"{folder}/block={i}")
    schema = "query_id long, rank int, vec_id long, score long"
    return spark.read.schema(schema).parquet(*[f"{folder}/block={i}" for i in range(blocks)]) if blocks else spark.createDataFrame([], schema)


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with each component as floor(scale * x); vectors with NULL or non-finite parts are left out."""
    finite = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best matches of every stored vector whose vec_id is divisible by 50, among all others."""
    vectors = write_version(
        whole_vectors(spark.read.parquet(table_path(root, "embeddings"))), run_folder(spark, "whole_vectors")
    )
    return top_k(vectors, F.col("vec_id") % 50 == 0)
