"""Readers for the pipeline's input tables, stored as Parquet under one
root folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from civicflow.session import shared_dir

REQUEST_PAGES = "request_pages"
REQUEST_CHANGES = "request_changes"
FETCH_ATTEMPTS = "fetch_attempts"
DASHBOARD_REQUESTS = "dashboard_requests"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table; columns a plan does not use are pruned at the scan."""
    return spark.read.parquet(table_path(root, name))


def lake_dir(spark: SparkSession, root: str) -> str:
    """Where jobs over the tables under ``root`` keep the layers they write
    (Bronze pages, Silver, Gold, manifests): a folder in the cluster's
    shared storage, one per input root."""
    tag = hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "lake", tag)
