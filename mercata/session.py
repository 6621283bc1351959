"""Spark session defaults and the shared folder where jobs write their tables.

Jobs never pick a machine-local folder on a cluster.  Every table a job writes
goes below the folder the cluster names in ``spark.checkpoint.dir``; on a
``local[...]`` master without that setting a fresh temporary folder stands in,
because then the whole cluster is this one machine.
"""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "mercata",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC timestamps."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir``.

    When the setting is absent and the master is local, a new temporary folder
    is used; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="mercata-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return sc.getCheckpointDir()


_counter = itertools.count()


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one written table of this application."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tables/{name}-{next(_counter)}-{uuid.uuid4().hex[:8]}"


def in_parallel(spark: SparkSession, jobs: Sequence[Callable[[], T]], threads: int = 4) -> list[T]:
    """Run functions that start Spark jobs side by side, and return their results in order.

    Small fits spend most of their time between jobs, so others can use the executors meanwhile.
    """
    with ThreadPoolExecutor(threads) as pool:
        return list(pool.map(lambda job: inheritable_thread_target(spark)(job)(), jobs))
