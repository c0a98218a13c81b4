import math
import random

from fencewatch.llm import topk


def test_best_matches_equal_full_comparison(spark):
    rng = random.Random(5)
    vectors = {i: [rng.gauss(0, 0.2) for _ in range(12)] for i in range(0, 900, 3)}
    vectors |= {i: vectors[0] for i in range(1, 60, 3)}  # many ties
    vectors |= {901: None, 902: [0.1, None], 903: [math.nan] * 12, 904: [math.inf] * 12, 905: [0.5, 0.5], 950: []}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").repartition(4)
    got = topk.top_k(topk.whole_vectors(frame), topk.F.col("vec_id") % 50 == 0, query_block=7).collect()
    good = {
        i: [math.floor(256 * x) for x in v]
        for i, v in vectors.items()
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    expected = set()
    for q in (i for i in good if i % 50 == 0):
        scored = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scored[:5])}
    assert {tuple(r) for r in got} == expected


def test_sparse_vectors_skip_candidates():
    """Made-up vectors with few values: once good matches are known, only candidates with an essential term are scored."""
    rng = random.Random(9)
    values = topk.np.zeros((40, 2000))
    for row in range(2000):
        for term in rng.sample(range(40), 3):
            values[term, row] = rng.randint(-9, 9)
    values[:, 1900:] = 0  # candidates without any value
    query = topk.np.array([50.0 if term < 3 else 1.0 for term in range(40)])
    shard = topk.Shard(topk.np.arange(2000), values)
    scores = query @ values
    expected = sorted(range(2000), key=lambda i: (-scores[i], i))[:5]
    first = topk.shard_top_k(query, -1, shard, (topk.np.empty(0), topk.np.empty(0, int)), 5)
    assert first[1].tolist() == expected
    terms, essential, _ = shard.split(query, first[0][-1])
    assert set(terms[:essential]) <= {0, 1, 2} and 0 < len(shard.candidates(terms[:essential])) < 500
    again = topk.Shard(topk.np.arange(5000, 7000), values)
    assert topk.shard_top_k(query, -1, again, first, 5)[1].tolist() == [i for i in sorted([*range(2000), *range(5000, 7000)], key=lambda i: (-scores[i % 5000], i))[:5]]


def test_repeated_rows_and_extra_columns(spark):
    rows = [(0, [1.0], "a"), (7, [0.5], "b"), (7, [0.5], "b"), (8, [-0.5], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string")
    got = topk.top_k(topk.whole_vectors(frame), topk.F.col("vec_id") == 0).collect()
    assert sorted(tuple(r) for r in got) == [(0, 1, 7, 256 * 128), (0, 2, 7, 256 * 128), (0, 3, 8, -256 * 128)]


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [0.5]), (1, [0.25])], "vec_id long, embedding array<float>")
    got = topk.top_k(topk.whole_vectors(few), topk.F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 128 * 64)]
    assert topk.top_k(topk.whole_vectors(few.limit(0)), topk.F.col("vec_id") == 0).count() == 0
