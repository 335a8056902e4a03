"""Versioned storage of a master table.

Each load writes the whole new state to a folder of its own and only then
appends a row to the version log, which names the folder. So readers never see
a half-written load, and a load that failed while writing leaves the current
version in place and can be repeated at once. Older versions stay
readable as backups; ``retain`` keeps the newest N besides the current one.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version int, path string, event string, run_time timestamp, process string, status string, rows bigint"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.log_path = os.path.join(self.root, "_versions")
        self._made: set[str] = set()

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            # no version written yet
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _entries(self) -> list:
        # The log holds one row per load event, so it stays small.
        return self.log().orderBy("version").collect()

    def current_version(self) -> int | None:
        live = [r.version for r in self._entries() if r.status == "committed"]
        return max(live) if live else None

    def events_done(self) -> set[str]:
        return {r.event for r in self._entries() if r.status == "committed"}

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.current_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.format(self.fmt).load(self._paths()[version])

    def read_event(self, event: str) -> DataFrame:
        """The version that ``event`` committed."""
        return self.read(max(r.version for r in self._entries() if r.status == "committed" and r.event == event))

    def _paths(self) -> dict[int, str]:
        return {r.version: r.path for r in self._entries() if r.status == "committed"}

    def commit(self, df: DataFrame, event: str, process: str, run_time: datetime) -> int:
        """Write ``df`` as the next version, then record it as current."""
        entries = self._entries()
        version = (max(r.version for r in entries) + 1) if entries else 1
        path = os.path.join(self.root, f"v{version:05d}-{uuid.uuid4().hex[:12]}")
        df.write.mode("errorifexists").format(self.fmt).save(path)
        self._made.add(path)
        rows = self.spark.read.format(self.fmt).load(path).count()
        self._append_log(version, path, event, run_time, process, "committed", rows)
        return version

    def _append_log(self, version, path, event, run_time, process, status, rows):
        row = [(version, path, event, run_time.replace(tzinfo=None) if run_time.tzinfo else run_time, process,
                status, rows)]
        self.spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def retain(self, keep: int) -> list[int]:
        """Keep the current version and its newest ``keep`` backups; older ones are expired in the log.

        Folders written by this object are removed; folders of earlier runs
        are only expired, never deleted.
        """
        entries = self._entries()
        expired = {r.version for r in entries if r.status == "expired"}
        live = sorted({r.version for r in entries if r.status == "committed"} - expired)
        backups = live[:-1]
        drop = backups[:max(0, len(backups) - keep)]
        now, paths = datetime.now(timezone.utc).replace(tzinfo=None), self._paths()
        for v in drop:
            path = paths[v]
            self._append_log(v, path, "retain", now, "retain", "expired", 0)
            if path in self._made:
                jvm = self.spark._jvm
                p = jvm.org.apache.hadoop.fs.Path(path)
                p.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(p, True)
                self._made.discard(path)
        return drop

    def versions(self) -> DataFrame:
        """Latest status of every version."""
        log = self.log()
        last = log.groupBy("version").agg(F.max_by("status", F.when(F.col("status") == "expired", 1).otherwise(0))
                                          .alias("status"))
        return (log.where(F.col("status") == "committed").drop("status")
                .join(last, "version").orderBy("version"))
