"""Per-micro-batch output folders, with periodic compaction.

Every streaming job here writes each micro-batch's results to
``<table>/batch=<id>`` with overwrite, so a micro-batch replayed after a
failure replaces exactly its own files, and a later batch reads only the
finished folders of earlier batches (those with a ``_SUCCESS`` marker).

A long-running stream would otherwise read one more folder per micro-batch,
forever.  :func:`compact` folds every finished batch below a batch id C into
one ``<table>/compact=<C>`` folder; readers take the newest finished
compaction at or below their bound plus the batch folders from C on, so the
number of folders a micro-batch reads stays below the compaction interval
(plus one).  Compaction writes a new folder and never touches the folders it
read, so a compaction that fails half-way is simply ignored (no
``_SUCCESS``) and redone by a later micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH, COMPACT = "batch", "compact"

# Finished batch folders after which a stream's table is compacted.
COMPACT_EVERY = 24


def batch_path(table: str, batch_id: int) -> str:
    return f"{table}/{BATCH}={batch_id:012d}"


def compact_path(table: str, upto: int) -> str:
    return f"{table}/{COMPACT}={upto:012d}"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """No rows; a plain query, so that no task has to start a Python process for them."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def _finished(spark: SparkSession, table: str, kind: str) -> list[tuple[int, str]]:
    """(id, path) of the finished ``kind=<id>`` folders of ``table``, in id order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not name.startswith(kind + "="):
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((int(name.split("=", 1)[1]), status.getPath().toString()))
    return sorted(found)


def finished_batches(spark: SparkSession, table: str, before: int | None = None) -> list[str]:
    """Paths of the finished batch folders of ``table`` (ids below ``before``), in id order."""
    return [p for bid, p in _finished(spark, table, BATCH) if before is None or bid < before]


def _sources(spark: SparkSession, table: str, before: int | None) -> tuple[int | None, list[str]]:
    """The newest finished compaction at or below ``before`` (its id or None) and
    the paths that together hold every finished batch below ``before``."""
    compactions = [(c, p) for c, p in _finished(spark, table, COMPACT) if before is None or c <= before]
    start, paths = None, []
    if compactions:
        start, path = compactions[-1]
        paths.append(path)
    for bid, p in _finished(spark, table, BATCH):
        if (start is None or bid >= start) and (before is None or bid < before):
            paths.append(p)
    return start, paths


def read_batches(spark: SparkSession, table: str, schema, before: int | None = None) -> DataFrame:
    """Every row written by the finished batches of ``table`` with ids below
    ``before`` (all when None): the newest compaction plus the later batch
    folders.  Empty when there are none."""
    _, paths = _sources(spark, table, before)
    if not paths:
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(*paths)


def compact(spark: SparkSession, table: str, schema, upto: int, every: int = COMPACT_EVERY) -> bool:
    """Fold the finished batches below ``upto`` into ``compact=<upto>`` once at
    least ``every`` batch folders lie after the newest compaction.

    Call it at the start of micro-batch ``upto``, before that batch reads the
    table: every batch below ``upto`` has committed by then, so the folded
    rows are final.  A replayed micro-batch finds its compaction finished and
    does nothing.  Returns whether a compaction was written.
    """
    start, paths = _sources(spark, table, upto)
    if start == upto:
        return False
    fresh = len(paths) - (0 if start is None else 1)
    if fresh < every:
        return False
    spark.read.schema(schema).parquet(*paths).write.mode("overwrite").parquet(compact_path(table, upto))
    return True


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


class EarlierBatches:
    """What the earlier micro-batches of a running stream wrote to ``table``.

    The folders are listed when the stream starts and when they are compacted;
    in between each finished batch adds its own, so a micro-batch lists nothing.
    """

    def __init__(self, table: str, schema, every: int = COMPACT_EVERY):
        self.table, self.schema, self.every = table, schema, every
        self.paths: list[str] | None = None

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Every row of the batches below ``batch_id``, the one now running."""
        if self.paths is None or len(self.paths) > self.every:
            compact(spark, self.table, self.schema, batch_id, self.every)
            self.paths = _sources(spark, self.table, batch_id)[1]
        if not self.paths:
            return empty_table(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*self.paths)

    def add(self, batch_id: int) -> None:
        """Note that ``batch_id`` has been written."""
        self.paths.append(batch_path(self.table, batch_id))
