"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. When that setting is absent (a local
run or a test) a private folder is created once and recorded in the session, so
that every later job in the same session shares it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "rxtide", extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs: AQE on, UTC, no UI, Arrow transfer."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. Only when it is unset does
    this create a private folder and record it, so cluster settings always win.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        master = spark.conf.get("spark.master", "local")
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="rxtide-work-")
        spark.conf.set(CHECKPOINT_KEY, root)
    try:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    except Exception:  # Spark Connect sessions have no SparkContext
        pass
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return os.path.join(root, f"{name}.parquet")


def ship_package(spark: SparkSession) -> None:
    """Make this package's functions runnable by Python workers.

    Grouped pandas functions would otherwise be shipped by reference to their
    module, which the workers may not have installed; registering the package
    for pickling by value sends the code itself with each task.
    """
    from pyspark import cloudpickle

    import rxtide

    cloudpickle.register_pickle_by_value(rxtide)
