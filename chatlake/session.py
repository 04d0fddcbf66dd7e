"""Session helpers: a default local session and the shared folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "chatlake") -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    The session time zone is pinned to UTC, AQE is on (partition coalescing and skew
    join splitting), stream state lives in RocksDB (the de-duplication state of replayed
    calls grows with the number of calls), and the web UI is off. On a cluster, pass the cluster's settings
    through ``spark-submit`` instead; the jobs only rely on the time zone being UTC for
    display and on ``spark.checkpoint.dir`` naming a shared folder.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach; jobs write their
    outputs and reliable checkpoints below it. A local master may leave it unset: a fresh
    local folder then serves the session. Any other master without it is an error, as each
    executor would write to its own disk.
    """
    sc = spark.sparkContext
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current and sc.getCheckpointDir() is None:
        master = sc.master
        if not (master == "local" or master.startswith("local[")):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share (master is {master})")
        current = tempfile.mkdtemp(prefix="chatlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return (current or sc.getCheckpointDir()).rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job`` below the shared folder."""
    base = shared_dir(spark)
    return f"{base}/chatlake-out/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))

