"""Session settings and the shared work folder.

Jobs that write intermediate tables or outputs put them under the folder named by
``spark.checkpoint.dir``: on a cluster that is a shared file system every executor
can reach, so a lost executor never takes a written table with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job of this library is written for: AQE re-plans shuffles at run
# time (coalescing small partitions, splitting skewed ones), timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "terracluster",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the library's recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables, from ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        # One machine runs everything, so its own temporary folder is shared by all tasks.
        root = tempfile.mkdtemp(prefix="terracluster-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder name under the shared work folder, unique to this call."""
    return "/".join([checkpoint_root(spark), "terracluster", *parts, uuid.uuid4().hex])
