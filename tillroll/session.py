"""Session helpers: the shared work folder and a session builder for tools.

Jobs that write intermediate or staged tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` - a location every executor can
reach. The library never invents a machine-local folder on a cluster.
"""

from __future__ import annotations

import hashlib
import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for work tables: ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop)
    a fresh temporary folder is taken and registered as the checkpoint
    folder; on a cluster an absent setting is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    registered = sc.getCheckpointDir()
    if configured and not registered:
        # The session names the folder but the context has not taken it up.
        sc.setCheckpointDir(configured)
    root = configured or registered
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tillroll-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared root; ``unique`` appends a fresh run id."""
    segs = ["tillroll", *parts]
    if unique:
        segs.append(uuid.uuid4().hex)
    return posixpath.join(shared_root(spark), *segs)


def source_tag(root: str) -> str:
    """A short stable tag of an input folder, so outputs of different inputs never share a path."""
    return hashlib.sha1(root.encode()).hexdigest()[:12]


def output_path(spark: SparkSession, root: str, *parts: str) -> str:
    """Default folder of a job's output for the input folder ``root``."""
    return work_path(spark, *parts, source_tag(root))


def builder(app: str = "tillroll", master: str | None = None, partitions: int = 8) -> SparkSession.Builder:
    """A session builder with the settings the jobs are tuned for.

    ``partitions`` is the initial shuffle width: about the core count for a
    laptop, a few thousand on a large cluster; adaptive execution then
    coalesces small shuffle partitions to the advisory size and splits
    skewed ones. Streaming state lives in RocksDB, off the JVM heap.
    """
    b = (
        SparkSession.builder.appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
    )
    if master:
        b = b.master(master)
    return b
