"""Session settings the jobs are designed for, and the checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes. AQE coalesces small shuffle partitions, turns
# sort-merge joins into broadcast joins when a side proves small at run time,
# and splits skewed partitions (one outlet can hold a large share of all
# lines). Timestamps are read and written in UTC.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the SQL settings above on a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "outletflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings.

    On a cluster leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` so that each shuffle partition holds roughly
    100-200 MB at the target data volume (AQE merges smaller ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there so a lost executor does not force
    a recomputation from the first iteration. The folder must be on storage
    every executor can reach. Only a session whose executors are threads of
    its own process (``local[...]``) gets a temporary folder when it names
    none; a cluster has to name one.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir")
    if folder:
        if not context.getCheckpointDir():
            context.setCheckpointDir(folder)
        return folder
    folder = context.getCheckpointDir()  # set on the context itself
    if folder:
        return folder
    if not context.master.startswith("local[") and context.master != "local":
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running this job"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="outletflow-"))
    return context.getCheckpointDir()
