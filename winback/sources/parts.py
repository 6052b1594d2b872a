"""A stored table cut into parts by a key; a change rewrites only the parts that it touches.

Every commit writes the changed parts into a folder of its own and then a small list that says which commit holds
each part now.  A list counts once its marker file exists.  Readers take the newest one, so they see either the table
before a commit or the one after it, and files of untouched parts stay as they are.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.sources import storage

_PART = "table_part"


class PartedTable:
    """Rows of ``schema`` under ``root``, dealt into ``parts`` by a hash of ``keys``.

    A part is the least that a change reads and writes; it should hold some hundred megabytes at most.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: Sequence[str], parts: int = 64):
        self.spark, self.root, self.schema = spark, root, schema
        self.part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")

    def _latest(self) -> dict:
        """Number of the newest commit, and the commit that holds each part."""
        done = [int(n.split(".")[0]) for n in storage.list_names(self.spark, self.root) if n.endswith(".done")]
        return json.loads(storage.read_text(self.spark, self._file(max(done), "json"))) if done else {"commit": 0, "parts": {}}

    def _file(self, commit: int, kind: str) -> str:
        return storage.join_path(self.root, f"{commit}.{kind}")

    def _read(self, parts: dict[str, int]) -> DataFrame:
        paths = [storage.join_path(self.root, f"commit-{commit}", f"{_PART}={part}") for part, commit in parts.items()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self._read(self._latest()["parts"])

    def change(self, rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Put ``merge(stored, rows)`` in place of the stored rows of every part that ``rows`` touch; returns the table.

        ``merge`` must keep rows in their part, that is, leave the keys as they are.
        """
        storage.shared_root(self.spark)  # checkpoints need the session's checkpoint directory
        rows = rows.checkpoint()
        latest = self._latest()
        touched = [str(r[0]) for r in rows.select(self.part).distinct().collect()]  # at most one per part
        if not touched:
            return self.read()
        stored = self._read({p: latest["parts"][p] for p in touched if p in latest["parts"]})
        commit = latest["commit"] + 1
        merge(stored, rows).withColumn(_PART, self.part).hint("rebalance", _PART).write.mode("overwrite").partitionBy(_PART).parquet(
            storage.join_path(self.root, f"commit-{commit}")
        )
        parts = {**latest["parts"], **dict.fromkeys(touched, commit)}
        storage.write_text(self.spark, self._file(commit, "json"), json.dumps({"commit": commit, "parts": parts}))
        storage.write_text(self.spark, self._file(commit, "done"), "")
        return self.read()
