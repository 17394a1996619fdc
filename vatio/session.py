"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "vatio") -> SparkSession:
    """A local session configured the way the jobs expect.

    Wall-clock timestamps without zone are the norm for every input, so the
    session zone is pinned to UTC to keep any zoned conversion an identity.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("VATIO_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that keep state (streaming checkpoints, report tables, published
    files, lineage cuts) write below this folder so that any executor, and a
    restarted driver, can see it. When the setting is absent and Spark runs in
    local mode, a fresh local folder is created and registered; on a cluster
    the setting is required.
    """
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if conf:
        path = conf
    else:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="vatio-shared-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder below the shared folder, owned by one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def computed_once(df: DataFrame) -> DataFrame:
    """``df``, computed now and kept below the shared folder, for jobs that read it more than once.

    It is written as a table, since a checkpoint computes its rows twice: to count them and to keep them.
    """
    path = run_dir(df.sparkSession, "computed")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
