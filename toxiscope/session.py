"""Session helpers: settings the jobs rely on and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Ranking filters (`row_number() <= n`) are planned as a map-side partial
# limit only when n is at most this threshold; the corpus caps go up to tens
# of thousands, so the default of 1000 is raised.
WINDOW_GROUP_LIMIT = 1_000_000


def build_session(app_name: str = "toxiscope", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.optimizer.windowGroupLimitThreshold": str(WINDOW_GROUP_LIMIT),
        "spark.ui.enabled": "false",
        # Checkpoint files go once no DataFrame refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_settings(spark)
    return spark


def ensure_settings(spark: SparkSession, limit: int = 0) -> None:
    """Pin UTC, accept JSON with repeated keys and give ranking filters up to ``limit`` a map-side limit."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    current = int(spark.conf.get(key, "1000"))
    wanted = max(limit, WINDOW_GROUP_LIMIT)
    if current < wanted:
        spark.conf.set(key, str(wanted))


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system (HDFS, S3, ...).
    Only a local-mode session without the setting gets a fresh temporary
    folder, which is then also used for RDD checkpoints.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="toxiscope-")
        spark.conf.set("spark.checkpoint.dir", path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path.rstrip("/") + "/rdd")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used folder under the shared folder for one run."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def together(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs at once, wait for all and return their results in order; the first error is raised then.

    Jobs started from a stream belong to it and end with it.
    """
    if not jobs:
        return []
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [job.result() for job in running]
