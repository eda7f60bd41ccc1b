"""Spark session settings the library expects, and the checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "idweave", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs rely on.

    Timestamps are zoneless, so the session is pinned to UTC; ANSI mode makes
    bad casts fail loudly; adaptive execution coalesces small shuffles and
    splits skewed join partitions (one shared kiosk account sends a tenth of
    all events).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be shared storage configured by the deployment.
    Only a local-mode session without the setting gets a private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
        configured = tempfile.mkdtemp(prefix="idweave-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a Parquet table in the shared checkpoint folder.

    Used inside driver loops and before wide fan-out, so that each step starts
    from stored data rather than a plan that grows with every round, and so a
    lost executor never forces recomputing earlier rounds.  Writing Parquet
    runs the plan once (an RDD checkpoint computes it twice unless cached) and
    gives adaptive execution exact input sizes.
    """
    spark = df.sparkSession
    folder = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{folder}/idweave-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like :func:`cut_lineage` whose tables are deleted when the block ends.

    Whatever is to last must be stored elsewhere before that.
    """
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/idweave-scratch-{uuid.uuid4().hex}"

    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    try:
        yield store
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
