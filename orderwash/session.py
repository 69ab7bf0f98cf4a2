"""Session helpers: time zone, scoped settings and the shared work folder."""

from __future__ import annotations

import tempfile
from contextlib import contextmanager
from typing import Iterator

from pyspark.sql import DataFrame, SparkSession

_UNSET = object()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Order times are wall-clock strings read as UTC; year, month and date
    extraction must not depend on where the driver runs.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def conf_scope(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Apply SQL settings for the duration of a block and restore them after.

    Settings only matter when an action runs, so callers must run their
    actions (or materialise results) inside the block.
    """
    previous: dict[str, object] = {}
    for key, value in settings.items():
        previous[key] = spark.conf.get(key, None) if spark.conf.isModifiable(key) else _UNSET
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None or value is _UNSET:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for written tables and checkpoints.

    The folder comes from ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a private temporary folder, which is then
    recorded in the session so later calls agree.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="orderwash-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def materialise(df: DataFrame) -> DataFrame:
    """Run ``df`` now and cut its lineage with a reliable checkpoint."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for outputs a job owns and replaces."""
    return "/".join([shared_dir(spark), "orderwash", *parts])
