"""Session helpers: the shared checkpoint folder and lineage cutting.

Iterative algorithms build a new DataFrame every round; without cutting the
lineage the plan (and its analysis time) grows with the round count, and a
lost executor would recompute every earlier round.  ``cut_lineage`` writes the
round's state to the cluster's checkpoint folder (``spark.checkpoint.dir``) so
later rounds start from files that survive executor loss.
"""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark import cloudpickle

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def ship_module(name: str) -> None:
    """Pickle the functions of module ``name`` by value when tasks use them, so
    Python workers need not import this package."""
    cloudpickle.register_pickle_by_value(sys.modules[name])


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring it from the session.

    The folder comes from ``SparkContext.getCheckpointDir()`` or the
    ``spark.checkpoint.dir`` setting.  Only a local-mode session (one machine,
    as in tests) without either gets a fresh private folder; a cluster session
    must name a shared folder, since executors on other hosts read it.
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
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="graphloom-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for tables a job writes."""
    return f"{checkpoint_dir(spark).rstrip('/')}/graphloom/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once into the checkpoint folder and return the copy.

    The frame is persisted first so the reliable checkpoint reads the cached
    blocks instead of recomputing the round a second time.  The returned
    frame keeps the physical partitioning of ``df``.
    """
    checkpoint_dir(df.sparkSession)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out


def broadcast_limit(spark: SparkSession) -> int:
    """Bytes below which a side of a join may be broadcast (the session setting)."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    raw = str(raw).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix):
            return int(float(raw[: -len(suffix)]) * units[suffix])
    return int(raw)


def fits_broadcast(spark: SparkSession, rows: int, row_bytes: int) -> bool:
    """True when ``rows`` rows of about ``row_bytes`` bytes may be broadcast."""
    limit = broadcast_limit(spark)
    return limit > 0 and rows * row_bytes <= limit


class RoundState:
    """State of an iterative job, kept cheap to reuse and safe to lose.

    ``keep`` checkpoints a round's frame (one job that also counts it), so the
    stored frame depends on files only: a lost executor never recomputes
    earlier rounds and no plan grows with the round count.

    ``lazy=True`` only marks the frame for caching, for a linear chain where
    each round reads the previous one and the next stored round computes it as
    a side effect; every ``interval``-th kept frame is checkpointed even when
    lazy, which bounds the chain.  Cached frames are released only when a
    checkpointed frame replaces their chain: releasing a cached frame that a
    live cached frame still depends on would drop the dependent's cache too.
    """

    def __init__(self, interval: int = 4):
        self.interval = max(1, int(interval))
        self.rounds = 0
        self._chain: dict[int, list[DataFrame]] = {}
        self._static: list[DataFrame] = []
        self._live: list[DataFrame] = []

    def keep(self, df: DataFrame, replaces: DataFrame | None = None,
             lazy: bool = False) -> tuple[DataFrame, int | None]:
        """Store ``df`` as a round's state; returns it and its row count (None when lazy)."""
        self.rounds += 1
        ancestors: list[DataFrame] = []
        if replaces is not None:
            ancestors = self._chain.pop(id(replaces), []) + [replaces]
        if not lazy or self.rounds % self.interval == 0:
            out = cut_lineage(df)
            n = out.count()
            for old in ancestors:
                old.unpersist()
            return out, n
        out = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._chain[id(out)] = ancestors
        self._live.append(out)
        return out, None

    def hold(self, df: DataFrame) -> DataFrame:
        """Persist a frame reused by every round (released by ``release``)."""
        out = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._static.append(out)
        return out

    def release(self) -> None:
        """Release every frame this state cached (call once the result is stored)."""
        for df in self._static + self._live:
            df.unpersist()
        self._chain, self._static, self._live = {}, [], []
