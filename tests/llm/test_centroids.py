import hashlib
import math
import random

import pytest

from fencewatch.llm import centroids


def plain_clusters(vectors, clusters, rounds):
    """The same clustering, one vector after the other."""
    order = sorted(vectors, key=lambda row: (hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]))
    at = [list(v) for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(at))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in vectors]
        for i in set(own):
            mine = [v for (_, v), c in zip(vectors, own) if c == i]
            at[i] = [sum(column) // len(mine) for column in zip(*mine)]
    found = [(vec_id, *reversed(nearest(v))) for vec_id, v in vectors]
    total = sum(d for _, _, d in found)
    return sorted((i, c, d, sum(e for _, o, e in found if o == c), total, at[c]) for i, c, d in found)


@pytest.mark.parametrize("clusters", [5, 400])
def test_equals_plain_clustering(spark, clusters):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(i % 4, 0.7) for _ in range(6)]) for i in range(150)]
    rows += [(200 + i, rows[7][1]) for i in range(60)] + [rows[3]] * 4  # copies, and one row repeated
    odd = [(300, None), (301, []), (302, [1.0] * 5), (303, [None] * 6), (304, [math.nan] * 6), (305, [-math.inf] * 6), (None, [1.0] * 6)]
    frame = spark.createDataFrame(
        [(i, v, 1, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int, vector string"
    ).repartition(3)
    got = centroids.cluster(centroids.whole_vectors(frame, width=6), clusters, rounds=3).collect()
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    assert sorted(tuple(r) for r in got) == plain_clusters(whole, clusters, 3)


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert centroids.cluster(centroids.whole_vectors(none)).count() == 0
