"""Checkpoints and scratch paths in the directory shared by all cluster nodes."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from clickmill.jvm import get_observed_metrics


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else the context's checkpoint folder.

    Only a single-machine session that has neither falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="clickmill-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/clickmill/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_aggregates(
    frame: DataFrame, *metrics: Column
) -> tuple[DataFrame, list[float]]:
    """Checkpoint the DataFrame and compute numeric aggregates (0 if it is empty) in one pass."""
    observed = frame.observe("totals", *metrics)
    return checkpoint(observed), get_observed_metrics(observed, "totals")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block and unpersist it on exit."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
