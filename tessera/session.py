"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Re-plan at runtime: coalesce small shuffles, split skewed join partitions,
    # turn joins into broadcasts once the real size of a side is known.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "tessera", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings (explicit ``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a filesystem every executor sees (HDFS, S3, ...). Only a
    local-mode session without the setting gets a fresh local folder, so that tests and
    laptops work out of the box.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tessera-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's stored tables under the shared checkpoint root."""
    return "/".join([checkpoint_root(spark), "tessera", *parts])
