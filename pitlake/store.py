"""Where jobs keep the tables they write, and how they read inputs.

Written tables live under the session's shared checkpoint folder (``spark.checkpoint.dir``),
each run in a folder of its own, so a job never overwrites or deletes anything it did not
create in the same run. Reading a written table back also cuts the lineage of long plans.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def store_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local session with no folder configured, a fresh temporary folder is set as the
    checkpoint folder; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="pitlake-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, for one written table."""
    return f"{store_root(spark)}/pitlake/{name}/run={uuid.uuid4().hex}"


def deal(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` to as many tasks as the session shuffles over.

    Left to itself the planner sizes tasks by bytes shuffled. Rows that repeat names, dates or prices compress
    so well that a few tasks would get them all, and need many times that in memory."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None, dealt: bool = False) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder and return it read back.

    With sort columns, rows are hash-partitioned on the folder and sort columns together, so a
    large folder value (one source can hold most rows) spreads over many tasks without the
    extra sampling pass a range partitioning would run over the whole input plan; each file
    comes out sorted, so later range filters skip row groups. ``dealt`` says that ``df`` is partitioned
    so already and only needs sorting.
    """
    spark = df.sparkSession
    path = new_table_path(spark, name)
    out = df
    keys = list(partition_by or []) + list(sort_within or [])
    if sort_within:
        out = (out if dealt else out.repartition(*keys)).sortWithinPartitions(*keys)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for small intermediate tables that feed several outputs, so the large inputs behind
    them are scanned once."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(store_root(spark))
    return df.checkpoint(eager=True)
