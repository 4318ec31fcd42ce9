"""Spark session settings and the shared work folder.

Jobs that must persist intermediate or published data (snapshot slots, stream
progress, lineage cuts) write below one shared folder. On a cluster that folder is
the one named by ``spark.checkpoint.dir``; the library only invents a folder when the
session runs in local mode and the setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(master: str = "local[*]", app_name: str = "firmograph",
                  shuffle_partitions: int = 8, extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set and the session is local, a fresh folder is created and registered
    as the checkpoint folder; on a cluster a missing setting is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="firmograph-")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder, for one run of one job."""
    base = shared_dir(spark)
    if "://" in base:
        return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    path = os.path.join(base, f"{purpose}-{uuid.uuid4().hex}")
    os.makedirs(path, exist_ok=False)
    return path


def utc_datetime(micros: int | None):
    """A zone-aware UTC datetime from microseconds since the epoch (None stays None)."""
    from datetime import datetime, timedelta, timezone
    if micros is None:
        return None
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=int(micros))
