"""Session helpers: shared storage for checkpoints and job state, and the
runtime settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Reliable checkpoints, streaming checkpoints and written intermediate
    tables all live under it, so they survive the loss of an executor.  A
    local session without the setting gets a fresh private folder; a
    cluster session without it is an error, since a machine-local folder
    would not be visible to other executors.
    """
    sc = spark.sparkContext
    path = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not path:
        current = sc._jsc.sc().getCheckpointDir()
        if current.isDefined():
            return current.get()
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage")
        path = tempfile.mkdtemp(prefix="civicflow-")
        spark.conf.set(_CHECKPOINT_KEY, path)
    current = sc._jsc.sc().getCheckpointDir()
    if not current.isDefined():
        sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of job ``name``."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a reliable checkpoint and return the cut-off copy."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def apply_job_settings(spark: SparkSession) -> None:
    """Runtime settings every job expects: adaptive execution with partition
    coalescing and skew-join splitting, so shuffle sizes and small-side
    broadcasts are decided from measured sizes at run time."""
    for key, value in (
        ("spark.sql.adaptive.enabled", "true"),
        ("spark.sql.adaptive.coalescePartitions.enabled", "true"),
        ("spark.sql.adaptive.skewJoin.enabled", "true"),
    ):
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package_dir: str) -> None:
    """Make the Python package at ``package_dir`` importable on executors
    (``addPyFile`` of a zip built once per session).  Python data sources
    and transports named by module path run there, not on the driver."""
    import zipfile

    key = (id(spark.sparkContext), os.path.abspath(package_dir))
    if key in _SHIPPED:
        return
    name = os.path.basename(os.path.abspath(package_dir))
    out = os.path.join(tempfile.mkdtemp(prefix="civicflow-py-"), f"{name}.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for fname in files:
                if fname.endswith(".py"):
                    full = os.path.join(folder, fname)
                    arc = os.path.join(name, os.path.relpath(full, package_dir))
                    zf.write(full, arc)
    spark.sparkContext.addPyFile(out)
    _SHIPPED.add(key)


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors' Python workers."""
    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))
