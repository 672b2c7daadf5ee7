"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_LOCAL_FOLDERS: dict[str, str] = {}
# Jobs may call ``shared_dir`` from several threads at once (concurrent writes).
_FOLDER_LOCK = threading.Lock()


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "revlens") -> SparkSession:
    """A single-machine session with the settings the analyses assume.

    On a cluster, build the session with the cluster's own builder; the only
    settings the analyses need are a UTC session time zone and adaptive
    execution, and a shared ``spark.checkpoint.dir``.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Hot keys are split even where a later step then needs another shuffle.
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors can reach, taken from ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints below it.  When the setting is
    absent and the session runs in local mode (tests, development), a fresh
    folder is made once per application and used as the checkpoint folder; on a
    cluster the setting is required, because a machine-local folder would not
    be shared by the executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(_CHECKPOINT_KEY, None)
    with _FOLDER_LOCK:
        if configured:
            if not sc.getCheckpointDir():
                sc.setCheckpointDir(configured)
            return configured.rstrip("/")
        app = sc.applicationId
        if app not in _LOCAL_FOLDERS:
            if not sc.master.startswith("local"):
                raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by all executors")
            folder = tempfile.mkdtemp(prefix="revlens-")
            sc.setCheckpointDir(folder)
            _LOCAL_FOLDERS[app] = folder
        return _LOCAL_FOLDERS[app]


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder for a job's output table."""
    return os.path.join(shared_dir(spark), "tables", *parts)


def new_output_path(spark: SparkSession, name: str) -> str:
    """A path for one run's published table; results of earlier runs stay readable beside it."""
    return output_path(spark, name, uuid.uuid4().hex)


def state_path(spark: SparkSession, name: str, source: str) -> str:
    """A job's state folder below the shared folder, keyed by the source it reads.

    Resumable jobs keep progress next to their output; keying the folder by
    the source path keeps two sources from ever sharing progress.
    """
    digest = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:16]
    return output_path(spark, name, digest)
