"""A registry of saved models: every version, what was measured of it, and which one is current.

The registry is a log that only grows.  Each event is one small file, which
appears at once when its write is committed, so a reader sees a switch of the
current version entirely or not at all.  One writer at a time is expected.
"""

from __future__ import annotations

import json
import uuid
import zlib

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession

from mercata.session import checkpoint_root

_EVENTS = "step long, event string, version int, name string, path string, record string"


class ModelRegistry:
    """The models below the folder ``root``, which every executor can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _events(self) -> list[Row]:
        try:
            return self.spark.read.schema(_EVENTS).parquet(f"{self.root}/log").orderBy("step").collect()
        except AnalysisException as missing:
            if "PATH_NOT_FOUND" in str(missing) or "does not exist" in str(missing):
                return []
            raise

    def _append(self, event: str, version: int, name: str = "", path: str = "", record: dict | None = None) -> None:
        row = (len(self._events()), event, version, name, path, json.dumps(record or {}, sort_keys=True))
        self.spark.createDataFrame([row], _EVENTS).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def versions(self) -> DataFrame:
        """One row per version: ``version``, ``name``, ``path``, ``metrics`` as JSON, and ``is_current``."""
        events, current = self._events(), self.current()
        metrics = {e.version: e.record for e in events if e.event == "measured"}
        rows = [(e.version, e.name, e.path, metrics.get(e.version, "{}"), e.version == current) for e in events if e.event == "saved"]
        return self.spark.createDataFrame(rows, "version int, name string, path string, metrics string, is_current boolean")

    def find(self, name: str) -> int | None:
        return next((e.version for e in self._events() if e.event == "saved" and e.name == name), None)

    def save(self, name: str, model: PipelineModel, record: dict | None = None) -> int:
        """Store a model with what its users need to know, and return its version; a known name adds none."""
        known = self.find(name)
        if known is not None:
            return known
        version = 1 + sum(e.event == "saved" for e in self._events())
        path = f"{self.root}/models/{version}-{uuid.uuid4().hex[:8]}"
        model.write().save(path)
        self._append("saved", version, name, path, record)
        return version

    def measure(self, version: int, metrics: dict) -> None:
        self._append("measured", version, record=metrics)

    def switch(self, version: int) -> None:
        """Make ``version`` the one that scoring jobs load."""
        self._append("current", version)

    def current(self) -> int | None:
        return next((e.version for e in reversed(self._events()) if e.event == "current"), None)

    def load(self, version: int | None = None) -> tuple[PipelineModel, dict]:
        """A version, by default the current one, and its record."""
        version = self.current() if version is None else version
        for e in self._events():
            if e.event == "saved" and e.version == version:
                return PipelineModel.load(e.path), json.loads(e.record)
        raise LookupError(f"{self.root} holds no version {version}")


def model_registry(spark: SparkSession, name: str, data_dir: str) -> ModelRegistry:
    """The registry of the models of one purpose that were trained on the tables in ``data_dir``."""
    return ModelRegistry(spark, f"{checkpoint_root(spark).rstrip('/')}/registry/{name}-{zlib.crc32(data_dir.encode()):08x}")
