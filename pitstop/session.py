"""Session helpers: sane defaults and the shared folder for checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pitstop", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The jobs read and write UTC wall-clock timestamps, so the session time zone
    is pinned to UTC. Extra settings are passed as keyword arguments with dots
    replaced by underscores, e.g. ``spark_sql_shuffle_partitions="8"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Stateful and multi-pass jobs keep their state and intermediate tables
    here so that a lost executor does not lose work. The folder must be set
    by whoever runs the session; nothing here picks a machine-local default.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example with SparkContext.setCheckpointDir) before running stateful jobs"
        )
    return path


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique sub-folder of the checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``fresh_folder`` named in this run, once nothing reads it any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def ship_with_tasks(module_name: str) -> None:
    """Serialise a module's functions by value into Python tasks.

    Folds and stream handlers run in Python workers; shipping their module by
    value means executors need no installed copy of this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
