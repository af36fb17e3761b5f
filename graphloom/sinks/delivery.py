"""Delivering statement batches to a caller's sink from the executors.

``deliver`` sends each batch once through the caller's ``send`` function
inside ``mapInPandas`` tasks, with one rate limiter per task, and records a
status row per batch (``ok`` or ``failed`` with the error).  A failed batch
does not stop the job.  Statuses are written to a status folder; a later run
over the same folder skips batches recorded as ``ok`` with the same statement, so
rerunning a job never resends what was delivered and a changed statement is sent.  (Within one run a lost task can resend
its batches: delivery is at-least-once, so ``send`` should be idempotent.)
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from graphloom.session import ship_module

# Executors may not have this package installed: send this module's code with
# the tasks that use it.
ship_module(__name__)

STATUS_SCHEMA = "status string, error string, sent_at timestamp"


class RateLimiter:
    """At most ``rate`` permits per second, for one task."""

    def __init__(self, rate: float):
        self.interval = 1.0 / rate if rate and rate > 0 else 0.0
        self.next_at = 0.0

    def acquire(self) -> None:
        if not self.interval:
            return
        now = time.monotonic()
        if now < self.next_at:
            time.sleep(self.next_at - now)
            now = self.next_at
        self.next_at = now + self.interval


def _sender(send: Callable[[str], None], keys: Sequence[str], rate: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        limiter = RateLimiter(rate)
        for pdf in batches:
            status, errors, stamps = [], [], []
            for statement in pdf["statement"]:
                limiter.acquire()
                try:
                    send(statement)
                    status.append("ok")
                    errors.append(None)
                except Exception as exc:  # the batch is recorded as failed, the job goes on
                    status.append("failed")
                    errors.append(f"{type(exc).__name__}: {exc}")
                stamps.append(pd.Timestamp.now(tz="UTC").tz_localize(None))
            out = pdf[list(keys)].copy()
            out["status"] = status
            out["error"] = errors
            out["sent_at"] = stamps
            yield out

    return run


def deliver(batches: DataFrame, send: Callable[[str], None], status_dir: str,
            keys: Sequence[str] = ("batch",), rate: float = 1024.0) -> DataFrame:
    """Send ``statement`` of every batch not yet delivered; return all statuses.

    ``batches`` has the key columns and ``statement``.  The statuses of this
    run are appended to ``status_dir`` as one new folder.
    """
    spark = batches.sparkSession
    columns = list(keys)
    keys = [*columns, "digest"]
    batches = batches.withColumn("digest", F.sha2("statement", 256))
    try:
        done = spark.read.parquet(status_dir).where(F.col("status") == "ok").select(*keys).distinct()
        todo = batches.join(done, keys, "left_anti")
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        todo = batches
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in batches.schema.fields if f.name in keys)
    sent = todo.select(*keys, "statement").mapInPandas(_sender(send, keys, rate), f"{key_schema}, {STATUS_SCHEMA}")
    sent.write.mode("overwrite").parquet(f"{status_dir.rstrip('/')}/run={uuid.uuid4().hex}")
    return spark.read.parquet(status_dir).drop("run", "digest")


class FolderSink:
    """A ``send`` function that writes each statement to its own file in a folder
    every executor can reach (a local or mounted path, or a ``file:`` URI);
    writing the same statement twice gives the same file."""

    def __init__(self, folder: str):
        from urllib.parse import urlparse

        parsed = urlparse(folder)
        if parsed.scheme == "file":
            folder = parsed.path
        elif parsed.scheme:
            raise ValueError(f"FolderSink writes to mounted paths only, not {parsed.scheme}: URIs")
        self.folder = folder.rstrip("/")

    def __call__(self, statement: str) -> None:
        import hashlib
        import os

        os.makedirs(self.folder, exist_ok=True)
        name = hashlib.sha256(statement.encode("utf-8")).hexdigest()[:32]
        with open(f"{self.folder}/{name}.txt", "w", encoding="utf-8") as fh:
            fh.write(statement)
