"""Clusters of whole-number vectors around centroids, computed in built-in expressions only.

Every round is one scan: an expression holding all centroids as literals
measures each vector's squared distance to each of them and keeps the
smallest pair of (distance, number), and column sums per cluster give the next
centroids.  Only those sums, one row per cluster, reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fencewatch.sources.tables import run_folder, table_path, write_version


def whole_vectors(embeddings: DataFrame, width: int = 64, scale: int = 64) -> DataFrame:
    """(vec_id, vector): each component x as the whole number floor(scale * x).

    Only vectors of exactly ``width`` components stay, none of them NULL or
    non-finite; rows without vec_id go too.  A component must fit 32 bits
    after scaling, else the job fails with an overflow error.
    """
    usable = (F.size("embedding") == width) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return embeddings.where(F.col("vec_id").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"),
    )


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """struct<distance, cluster> of the nearest centroid by squared distance; ties go to the smaller number."""
    literal = ", ".join(
        f"named_struct('cluster', {number}, 'at', array({', '.join(f'{x}L' for x in at)}))" for number, at in enumerate(centroids)
    )

    def measured(centroid: Column) -> Column:
        squares = F.zip_with(vector, centroid["at"], lambda a, b: (a - b) * (a - b))
        return F.struct(
            F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square).alias("distance"),
            centroid["cluster"].alias("cluster"),
        )

    return F.array_min(F.transform(F.expr(f"array({literal})"), measured))


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the floored mean of its vectors; one without vectors stays."""
    sums = [F.sum(F.col("vector")[i]).alias(f"sum{i}") for i in range(len(centroids[0]))]
    assigned = vectors.select("vector", nearest(F.col("vector"), centroids)["cluster"].alias("cluster"))
    out = list(centroids)
    for row in assigned.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        out[row["cluster"]] = [row[f"sum{i}"] // row["n"] for i in range(len(centroids[0]))]
    return out


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) of every row of ``vectors``.

    ``vectors`` has vec_id and ``vector``, arrays of whole numbers of one
    length.  The first centroids are the vectors whose SHA-256 of
    ``1:<vec_id>`` is smallest, so runs repeat; where there are fewer vectors
    than ``clusters``, each is one.  Repeated rows count as often as they
    occur.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    stored = write_version(vectors.select("vec_id", "vector"), run_folder(spark, "cluster_vectors"))
    start = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    centroids = [row["vector"] for row in stored.orderBy(start, "vector").limit(clusters).select("vector").collect()]
    if not centroids:
        empty = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
        return spark.createDataFrame([], empty)
    for _ in range(rounds):
        centroids = _moved(stored, centroids)
    found = stored.select("vec_id", nearest(F.col("vector"), centroids).alias("found"))
    placed = write_version(found.select("vec_id", "found.cluster", "found.distance"), run_folder(spark, "clusters"))
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(number, inertia[number], sum(inertia.values()), centroids[number]) for number in inertia]
    per_cluster = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(per_cluster), "cluster").select("vec_id", "cluster", "distance", *per_cluster.columns[1:])


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster all stored vectors; each centroid is shown by the SHA-256 of its components joined by commas."""
    found = cluster(whole_vectors(spark.read.parquet(table_path(root, "embeddings"))))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
