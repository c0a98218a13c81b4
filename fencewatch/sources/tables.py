"""Access to the stored tables and to the folder that jobs write into."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Tables of one data set: landed polls and their rows, uploaded boundary
# files, the stored state, the sent ledger, shortener replies and receipts.
TABLE_NAMES = [
    "feed_polls",
    "feed_rows",
    "boundary_files",
    "incident_state",
    "sent_ledger",
    "short_links",
    "delivery_receipts",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """The tables of one data folder, read lazily by attribute name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write: the session's checkpoint folder.

    On a cluster this is the shared location named by ``spark.checkpoint.dir``
    (or set with ``SparkContext.setCheckpointDir``), so written tables survive
    the loss of any executor.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "No shared folder to write into: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running a job that writes tables"
        )
    return folder.rstrip("/") + "/fencewatch"


def run_folder(spark: SparkSession, table: str, run: str | None = None) -> str:
    """Folder for one run's version of a table; a named run reuses its folder."""
    return f"{work_root(spark)}/{table}/run={run or uuid.uuid4().hex}"


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write a table version (replacing that version only) and read it back.

    Reading the written files back cuts the lineage, so later steps and any
    retried task start from stored data rather than recomputing the plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def init_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Create the stored tables as empty typed Parquet tables where absent.

    A first run then reads empty ``incidents``, ``sent_ledger`` and
    ``staging`` tables instead of failing; existing tables are left as they
    are (write mode ``ignore``).  Returns the path of each table.
    """
    from fencewatch.schemas import INCIDENT_SCHEMA, LEDGER_SCHEMA, STAGING_COLUMNS

    staging = T.StructType([f for f in INCIDENT_SCHEMA.fields if f.name in STAGING_COLUMNS])
    staging = T.StructType(
        [T.StructField(f.name, T.StringType()) if f.name in ("incident_datetime", "created_at", "updated_at", "location")
         else f for f in staging.fields]
    )
    paths = {}
    for name, schema in (("incidents", INCIDENT_SCHEMA), ("sent_ledger", LEDGER_SCHEMA), ("staging", staging)):
        path = f"{folder.rstrip('/')}/{name}"
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        paths[name] = path
    return paths
