"""Session settings and the shared work folder jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_WORK_SUBDIR = "trackwise"


def build_session(app_name: str = "trackwise", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = "8g"
                  ) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE coalesces the many small shuffle partitions of the reports and splits
    skewed join partitions (one outlet, run or article may hold a large share
    of the rows); the session time zone is UTC so timestamps print as stored.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        # Only takes effect when this call starts the JVM (local mode: the only heap).
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``), since every
    executor has to reach it. Only a local session without one gets a fresh
    temporary folder, so tests and notebooks work out of the box.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        # SparkContext appends a per-application sub-folder; use its parent.
        return ctx_dir.rstrip("/").rsplit("/", 1)[0]
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="trackwise-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/{_WORK_SUBDIR}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``trackwise`` importable in executors' Python workers, once per session.

    Operators that run Python on executors (workbook decoding, model-client
    calls, subword encoding) reference this package's helpers. On a cluster
    the package is not installed on the workers, so a zip of it is built on
    the driver and registered with ``addPyFile``; Spark distributes it.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="trackwise-pkg-")
    archive = os.path.join(folder, "trackwise.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
