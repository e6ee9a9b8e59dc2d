"""Versioned Parquet tables with an append-only commit log.

Parquet files cannot be updated in place, so every write goes to a new version folder and becomes visible
only when one row is appended to the table's commit log. A job that stops half way leaves an uncommitted
folder that readers never see; the previous version stays intact. A write can replace the whole table or
only some values of its partition column (copy-on-write of the touched partitions), and can carry a tag,
so that a retried batch can see that it was already applied. Several writes can be prepared first and then
published by one log entry, also across tables, so that readers see all of them or none.

The root folder must be shared by all executors (HDFS, object store or a shared mount). It comes from
the argument, else the session setting ``spark.marketmart.warehouse.dir``, else a ``marketmart``
folder inside the folder that ``spark.checkpoint.dir`` names, so that applications with the same settings
see the same tables.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAREHOUSE_CONF = "spark.marketmart.warehouse.dir"

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("part", T.StringType(), True),
        T.StructField("path", T.StringType(), False),
        T.StructField("tag", T.StringType(), True),
        T.StructField("partition_col", T.StringType(), True),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("table", T.StringType(), True),
    ]
)
# Log of the commits that name several tables.
_SHARED_LOG = "_shared"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint directory, from the SparkContext or ``spark.checkpoint.dir``."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint directory; a local-mode session without one gets a fresh folder of its own (all
    its executors share the machine). On a cluster it must be configured to a shared folder."""
    d = checkpoint_dir(spark)
    if d:
        return d
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketmart-"))
    return checkpoint_dir(spark)


class CheckFailed(RuntimeError):
    """A data-quality check failed; nothing was published."""


@dataclass(frozen=True)
class Prepared:
    """Written rows that no reader sees yet: the table, the log rows that publish them, and the rows."""

    table: str
    log_rows: list[tuple]
    frame: DataFrame


class Warehouse:
    """Versioned tables under ``root``. One writer per table is assumed: an instance remembers the commit
    logs it has read until it appends to them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._logs: dict[str, list] = {}

    @classmethod
    def for_session(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        root = root or spark.conf.get(WAREHOUSE_CONF, None)
        if not root:
            # The context's own checkpoint folder has a new random name in every application.
            shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
            root = shared.rstrip("/") + "/marketmart"
        return cls(spark, root)

    # ---- paths and log -------------------------------------------------------------------------

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _log_path(self, table: str) -> str:
        return f"{self.table_path(table)}/_commits"

    @staticmethod
    def _new_version() -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def _append_log(self, log: str, rows: list[tuple]) -> None:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        data = [(*row, now, table) for table, row in rows]
        # One file, so that all rows of a commit appear at once.
        self.spark.createDataFrame(data, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path(log))
        self._logs.clear()

    def _log(self, log: str) -> list:
        if log not in self._logs:
            try:
                self._logs[log] = self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path(log)).collect()
            except Exception as e:
                if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                    return []
                raise
        return self._logs[log]

    def commits(self, table: str) -> list:
        """All commit rows of a table, oldest first (one row per write or replaced partition)."""
        rows = self._log(table) + [r for r in self._log(_SHARED_LOG) if r.table == table]
        return sorted(rows, key=lambda r: (r.version, r.part or ""))

    def exists(self, table: str) -> bool:
        return any(r.kind == "full" for r in self.commits(table))

    def tags(self, table: str) -> set[str]:
        """Tags of the table's current contents: its latest full write and every commit after it."""
        commits = self.commits(table)
        fulls = [c.version for c in commits if c.kind == "full"]
        since = fulls[-1] if fulls else ""
        return {r.tag for r in commits if r.tag is not None and r.version >= since}

    # ---- writes --------------------------------------------------------------------------------

    def prepare(
        self,
        df: DataFrame,
        table: str,
        partition_by: str | None = None,
        tag: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> Prepared:
        """Write ``df`` as the table's whole next content, without publishing it.

        ``check`` is given the written rows and may raise. Rows of a partitioned table are first brought together by
        partition, in tasks of even size, so that the number of files follows the data and not tasks times partitions.
        """
        version = self._new_version()
        path = f"{self.table_path(table)}/v{version}"
        if partition_by:
            df.hint("rebalance", partition_by).write.mode("errorifexists").partitionBy(partition_by).parquet(path)
        else:
            df.write.mode("errorifexists").parquet(path)
        written = self.spark.read.parquet(path)
        if check is not None:
            check(written)
        return Prepared(table, [(version, "full", None, path, tag, partition_by)], written)

    def prepare_partitions(self, df: DataFrame, table: str, partition_col: str, tag: str | None = None) -> Prepared:
        """Write the complete new content of the partitions whose values occur in ``df``, without publishing it."""
        version = self._new_version()
        path = f"{self.table_path(table)}/v{version}"
        df.hint("rebalance", partition_col).write.mode("errorifexists").partitionBy(partition_col).parquet(path)
        written = self.spark.read.schema(df.schema).parquet(path)
        # One value per written partition: bounded by the number of partitions, not by rows.
        parts = [r[0] for r in written.select(F.col(partition_col).cast("string")).distinct().collect()]
        return Prepared(table, [(version, "part", p, path, tag, partition_col) for p in parts], written)

    def publish(self, *prepared: Prepared) -> None:
        """Make prepared writes visible together: one log file names them all, whichever tables they belong to."""
        rows = [(p.table, row) for p in prepared for row in p.log_rows]
        tables = {table for table, _ in rows}
        if rows:
            self._append_log(tables.pop() if len(tables) == 1 else _SHARED_LOG, rows)

    def write(
        self,
        df: DataFrame,
        table: str,
        partition_by: str | None = None,
        tag: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Replace the whole table by ``df``; publish only if ``check`` (given the written rows) passes."""
        prepared = self.prepare(df, table, partition_by, tag, check)
        self.publish(prepared)
        return prepared.frame

    def replace_partitions(self, df: DataFrame, table: str, partition_col: str, tag: str | None = None) -> list[str | None]:
        """Replace only the partitions whose values occur in ``df``, which holds their complete new content."""
        prepared = self.prepare_partitions(df, table, partition_col, tag)
        self.publish(prepared)
        return [row[2] for row in prepared.log_rows]

    def append(
        self, df: DataFrame, table: str, tag: str | None = None, check: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Add the rows of ``df`` to the table in one commit (nothing is rewritten), if ``check`` passes."""
        prepared = self.prepare(df, table, tag=tag, check=check)
        if self.exists(table):
            version, _, *rest = prepared.log_rows[0]
            prepared = Prepared(table, [(version, "append", *rest)], prepared.frame)
        self.publish(prepared)

    # ---- reads ---------------------------------------------------------------------------------

    def read(self, table: str) -> DataFrame:
        """The table as of its latest commit."""
        commits = self.commits(table)
        fulls = [c for c in commits if c.kind == "full"]
        if not fulls:
            raise FileNotFoundError(f"table {table} has no committed version under {self.root}")
        base = fulls[-1]
        latest: dict[str | None, object] = {}
        for c in commits:
            if c.kind == "part" and c.version > base.version:
                latest[c.part] = c
        appended = [c.path for c in commits if c.kind == "append" and c.version > base.version]
        if appended and latest:
            raise ValueError(f"table {table} has both appended rows and replaced partitions")
        if appended:
            return self.spark.read.parquet(base.path, *appended)
        if not latest:
            return self.spark.read.parquet(base.path)
        pcol = next(iter(latest.values())).partition_col
        by_path: dict[str, list[str | None]] = {}
        for part, c in latest.items():
            by_path.setdefault(c.path, []).append(part)

        def in_parts(values: list[str | None]):
            key = F.col(pcol).cast("string")
            known = [v for v in values if v is not None]
            cond = key.isin(known) if known else F.lit(False)
            if any(v is None for v in values):
                cond = cond | key.isNull()
            return cond

        frames = [self.spark.read.parquet(base.path).where(~F.coalesce(in_parts(list(latest)), F.lit(False)))]
        for path, parts in sorted(by_path.items()):
            frames.append(self.spark.read.parquet(path).where(in_parts(parts)))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def scoped_name(table: str, source: str) -> str:
    """A table name private to one input location, so runs over different inputs never mix."""
    return f"{table}_{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def require(name: str, expected: int, actual: int) -> None:
    """Raise CheckFailed unless the two figures agree."""
    if expected != actual:
        raise CheckFailed(f"check {name} failed: expected {expected}, got {actual}")
