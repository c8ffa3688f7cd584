"""Session settings and storage locations shared by every job."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """All feed times are UTC; dates and zone-less times are read in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and lineage cuts live below it. Where the
    setting is unset (a local session, as in tests) a private folder is made
    and registered, so that ``DataFrame.checkpoint`` works too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="paysift-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def warehouse_dir(spark: SparkSession, feed_root: str) -> str:
    """Stable folder for the tables built from one feed root; reruns replace them."""
    root = feed_root if ":" in feed_root.split("/")[0] else os.path.abspath(feed_root)
    digest = hashlib.sha1(root.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/paysift-warehouse/{digest}"


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a streaming job (landing, tables, checkpoints)."""
    return f"{shared_dir(spark)}/paysift-runs/{label}-{uuid.uuid4().hex[:12]}"
