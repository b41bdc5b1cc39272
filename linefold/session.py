"""Session construction and the shared work folder.

Jobs that save intermediate results, checkpoint lineage or keep streaming state
need a folder every executor can reach. The cluster names it in
``spark.checkpoint.dir``; :func:`shared_dir` reads it from the session and only
creates a private folder when the session runs in local mode without one.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings every linefold job relies on: adaptive execution (partition
# coalescing and skew-join splitting), UTC session time and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state in RocksDB: large key sets live on local disk, not heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None,
    app_name: str = "linefold",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
    driver_memory: str | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``master`` is left to the launcher when None. ``shuffle_partitions`` should
    follow the data: roughly input bytes / 128 MB for the largest shuffle.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if driver_memory:
        settings["spark.driver.memory"] = driver_memory
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for saved results, checkpoints and stream state.

    Taken from the session's checkpoint directory or ``spark.checkpoint.dir``.
    A local-mode session without either gets a fresh private folder, which is
    also registered as its checkpoint directory; any other session must name
    one, because a machine-local folder is unreachable from other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="linefold-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_id() -> str:
    """A run id that sorts by start time and does not collide within a second."""
    return f"{int(time.time())}-{uuid.uuid4().hex[:8]}"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return os.path.join(shared_dir(spark), "linefold", *parts)
