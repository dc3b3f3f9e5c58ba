"""A keyed Parquet table that is merged batch by batch and survives stops.

Layout under ``root``::

    data/run-<n>-<id>/      one merged batch (Parquet), written before its commit
    data/base-<n>-<id>/     a compacted snapshot covering runs 1..n
    _commits/<n>-run.json   one small file per committed run, created atomically
    _commits/<n>-base.json  the same for a snapshot; earlier commits are not read again

A run writes its batch to a fresh folder and only then creates its commit
file; readers see committed folders only.  A run stopped before its commit
therefore leaves nothing visible, and redoing it cannot double rows.

Merging is done on read (and by compaction): per key the row with the
greatest ordering value wins; on a tie the earlier run is kept, so an older
or equal version never replaces a stored one.  A run costs a write of its
own batch, not a rewrite of the table; compaction rewrites the table once
every ``compact_every`` runs so readers never face a long chain of batches.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.sinks.files import list_names, read_text_file, write_text_file

RUN_COL = "_run"


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, key: str, order: str, compact_every: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.order = order
        self.compact_every = compact_every

    # -- commit log -----------------------------------------------------
    def commits(self) -> list[dict]:
        """The commits since the last snapshot, that one included."""
        names = [n for n in list_names(self.spark, f"{self.root}/_commits") if n.endswith(".json")]
        last = max((i for i, n in enumerate(names) if n.endswith("-base.json")), default=0)
        return [json.loads(read_text_file(self.spark, f"{self.root}/_commits/{n}")) for n in names[last:]]

    def _commit(self, number: int, payload: dict) -> None:
        payload = dict(payload, number=number)
        write_text_file(self.spark, f"{self.root}/_commits/{number:010d}-{payload['kind']}.json", json.dumps(payload))

    def high_water_mark(self) -> int | None:
        """The greatest committed mark (an integer such as microseconds since the epoch)."""
        marks = [c["mark"] for c in self.commits() if c.get("mark") is not None]
        return max(marks) if marks else None

    # -- writes ---------------------------------------------------------
    def _reduce(self, df: DataFrame) -> DataFrame:
        cols = [c for c in df.columns if c not in (self.key, self.order, RUN_COL)]
        latest = F.max(F.struct(F.col(self.order), (-F.col(RUN_COL)).alias("_neg_run"),
                                *[F.col(c) for c in cols])).alias("_l")
        return (df.groupBy(self.key).agg(latest)
                  .select(self.key, *[F.col(f"_l.{c}").alias(c) for c in [self.order] + cols],
                          (-F.col("_l._neg_run")).alias(RUN_COL)))

    def merge(self, batch: DataFrame, mark: int | None = None) -> int:
        """Writes one batch and commits it; returns the run number."""
        existing = self.commits()
        number = (existing[-1]["number"] + 1) if existing else 1
        folder = f"{self.root}/data/run-{number:010d}-{uuid.uuid4().hex[:12]}"
        reduced = self._reduce(batch.withColumn(RUN_COL, F.lit(number)))
        reduced.write.parquet(folder)
        self._commit(number, {"kind": "run", "path": folder, "mark": mark})
        runs_since_base = sum(1 for c in existing if c["kind"] == "run"
                              and c["number"] > self._base_number(existing)) + 1
        if self.compact_every and runs_since_base >= self.compact_every:
            self.compact()
        return number

    def _base_number(self, commits: list[dict]) -> int:
        bases = [c for c in commits if c["kind"] == "base"]
        return bases[-1]["covers"] if bases else 0

    def compact(self) -> None:
        commits = self.commits()
        number = commits[-1]["number"] + 1
        folder = f"{self.root}/data/base-{number:010d}-{uuid.uuid4().hex[:12]}"
        self._merged(commits).write.parquet(folder)
        marks = [c["mark"] for c in commits if c.get("mark") is not None]
        self._commit(number, {"kind": "base", "path": folder, "covers": number - 1,
                              "mark": max(marks) if marks else None})

    # -- reads ----------------------------------------------------------
    def keys_at(self, value: Column) -> DataFrame:
        """Keys that some committed run stored with this ordering value."""
        paths = [c["path"] for c in self.commits()]
        return self.spark.read.parquet(*paths).where(F.col(self.order) == value).select(self.key).distinct()

    def _merged(self, commits: list[dict]) -> DataFrame:
        base = self._base_number(commits)
        paths = [c["path"] for c in commits if c["kind"] == "base" and c["covers"] == base] if base else []
        paths += [c["path"] for c in commits if c["kind"] == "run" and c["number"] > base]
        if not paths:
            raise FileNotFoundError(f"no committed data under {self.root}")
        return self._reduce(self.spark.read.parquet(*paths))

    def read(self) -> DataFrame:
        """The current table: one row per key."""
        return self._merged(self.commits()).drop(RUN_COL)
