"""Shared plumbing for jobs: table paths, output folders and saved models."""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.session import durable_dir, join_path, work_dir
from txnguard.sinks.files import list_names, qualify, read_text_file, write_text_file


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a table folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def output_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one job run under the shared work folder."""
    return join_path(work_dir(spark), "outputs", f"{name}-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}")


def lasting_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder in which every run of a job over ``source`` continues what earlier ones have committed."""
    return join_path(durable_dir(spark), name, hashlib.sha256(source.encode()).hexdigest()[:16])


def models_root(spark: SparkSession) -> str:
    return join_path(durable_dir(spark), "models")


def save_model(spark: SparkSession, model: PipelineModel, name: str, source: str,
               root: str | None = None) -> str:
    """Saves a fitted pipeline under a new version folder and records it."""
    return save_version(spark, model.write().save, name, source, root)


def save_version(spark: SparkSession, write: Callable[[str], object], name: str, source: str, root: str | None = None) -> str:
    """Lets ``write`` save something fitted under a new version folder, and records it.

    Versions are never overwritten: each save gets its own folder and its own
    record, so a reader can always go back to an earlier model.
    """
    root = root or models_root(spark)
    version = f"{name}-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    path = join_path(root, version)
    write(path)
    record = {"version": version, "path": path, "name": name, "source": source}
    write_text_file(spark, join_path(root, "_versions", f"{time.time_ns():020d}-{version}.json"),
                    json.dumps(record))
    return path


def latest_model(spark: SparkSession, name: str, source: str, root: str | None = None) -> str | None:
    """Path of the newest saved model with this name trained on ``source``."""
    root = root or models_root(spark)
    for entry in reversed(list_names(spark, join_path(root, "_versions"))):
        if not entry.endswith(".json"):
            continue
        record = json.loads(read_text_file(spark, join_path(root, "_versions", entry)))
        if record["name"] == name and record["source"] == source:
            return record["path"]
    return None


def put_in_service(spark: SparkSession, path: str, name: str, root: str | None = None) -> None:
    """Records that the saved model at ``path`` is the one to score with, under a name of the service."""
    folder = join_path(root or models_root(spark), "_in_service", name)
    write_text_file(spark, join_path(folder, f"{time.time_ns():020d}.json"), json.dumps({"path": path}))


def model_in_service(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    """Path of the saved model that was last put in service, by this or an earlier application."""
    folder = join_path(root or models_root(spark), "_in_service", name)
    records = [n for n in list_names(spark, folder) if n.endswith(".json")]
    return json.loads(read_text_file(spark, join_path(folder, records[-1])))["path"] if records else None


def source_id(spark: SparkSession, tables_dir: str) -> str:
    """Names the transactions a model learns from: their folder, how many rows it holds and when the last one landed."""
    rows, last = read_table(spark, tables_dir, "card_txns").agg(F.count("*"), F.max(F.unix_micros("ingested_at"))).first()
    return f"{qualify(spark, tables_dir)}#{rows}-{last}"
