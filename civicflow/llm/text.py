"""Column expressions and session settings shared by the text operators.

Words are runs of characters other than the six ASCII white-space
characters; every operator of this package uses that one definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.session import apply_job_settings, run_dir, ship_library

GAP = r"[\x20\x09-\x0D]+"

# Rows that go to a Python worker at once.  Texts average a few thousand
# characters, so a batch stays at some megabytes.
ROWS_PER_BATCH = 2000
BYTES_PER_BATCH = 32 << 20  # for rows of many texts or vectors


def text_settings(spark: SparkSession) -> None:
    """Adaptive execution, batches that fit a worker's memory, and this
    library on every worker's path."""
    apply_job_settings(spark)
    ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_PER_BATCH))


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The table of documents under ``root``."""
    text_settings(spark)
    return spark.read.parquet(f"{root}/documents.parquet")


def words(text: Column) -> Column:
    """Words of a text, in order; none for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def fold(doc_id: Column, n: int) -> Column:
    """Which of ``n`` folds a document is in, from its id alone."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % n


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back, so
    later steps neither repeat the work nor depend on live executors."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
