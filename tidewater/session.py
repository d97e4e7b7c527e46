"""Session and working-folder helpers.

Jobs that write tables, stream checkpoints or cut lineage need a folder every
executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never invented.  Only
a local-mode session (tests, notebooks) without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_ROOT_CONF = "spark.checkpoint.dir"
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def build_session(
    app_name: str = "tidewater",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on: it coalesces small shuffle partitions, splits
    skewed sort-merge join partitions and turns joins into broadcasts at run time
    when a side proves small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        # Takes effect only when this call starts the JVM (local runs and tests).
        "spark.driver.memory": "16g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared working root, setting the checkpoint folder if Spark lacks one.

    The root is ``spark.checkpoint.dir``.  When it is unset, a local-mode session
    gets a fresh temporary folder; any other session raises, because a folder on
    one machine is not reachable from the executors of a cluster.
    """
    root = spark.conf.get(_ROOT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors "
                "(for example on HDFS or object storage)"
            )
        root = tempfile.mkdtemp(prefix="tidewater-")
        spark.conf.set(_ROOT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared working root for one run of a job."""
    root = ensure_checkpoint_dir(spark)
    return f"{root}/tidewater/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table; later projections and filters are pushed into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing what this job stored there) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_batch_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand Python workers at most ``rows`` rows at once in the jobs that run inside the block.

    Spark counts rows and not bytes here, so batches of long texts take much memory on both sides.
    """
    before = spark.conf.get(_BATCH_CONF)
    # Zero or less stands for any number.
    spark.conf.set(_BATCH_CONF, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_CONF, before)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table under the shared working root and read it back.

    This cuts the lineage (a lost executor re-reads the files instead of
    recomputing the chain) and computes ``df`` once, where ``checkpoint()``
    computes an uncached input a second time to write it.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
