"""A profile of the Silver table: values, ranges and the most frequent texts of
every column, rows per day, and a check across fields."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow import schema as S
from civicflow.operators.conform import missing_fields

TOP = 5
_PARTS = 64  # the values of a column are ranked in so many parts first
REPORT = ("section string, name string, rows long, nulls long, distinct_values long, min_value double, "
          "max_value double, top_values array<string>")
log = logging.getLogger(__name__)


def _named(values: dict[str, Column]) -> Column:
    """Rows of ``name`` and ``value``, one for each entry."""
    return F.explode(F.array(*(F.struct(F.lit(n).alias("name"), v.alias("value")) for n, v in values.items())))


def _values(silver: DataFrame) -> DataFrame:
    """Per column: its number of distinct values and, for texts, the ``TOP``
    most frequent ones.  All columns are counted in one pass; the counts of a
    column are ranked in parts, and then the best of all parts."""
    columns = {f.name: (F.col(f.name) + F.lit(0.0) if f.dataType == T.DoubleType() else F.col(f.name)).cast("string")
               for f in S.SILVER_SCHEMA.fields}  # adding 0.0 makes -0.0 the same value as 0.0
    counts = (silver.select(_named(columns).alias("_")).select("_.*").where("value is not null")
              .groupBy("name", "value").agg(F.count("*").alias("n")).withColumn("part", F.pmod(F.xxhash64("value"), F.lit(_PARTS))))
    distinct = counts.groupBy("name").agg(F.count("*").alias("distinct_values"))
    texts = [f.name for f in S.SILVER_SCHEMA.fields if f.dataType == T.StringType()]
    order = [F.desc("n"), F.asc("value")]
    best = counts.where(F.col("name").isin(texts))
    for group in (["name", "part"], ["name"]):
        best = best.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("place") <= TOP)
    top = best.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias("top_values"))
    return distinct.join(top, "name", "left")


def profile_silver(silver: DataFrame) -> DataFrame:
    """Three sections: a row for each ``column`` (also of an empty table), one
    for each day ``partition``, and one ``check`` that counts requests closed
    before they were created."""
    kinds = {f.name: f.dataType for f in S.SILVER_SCHEMA.fields}
    numbers = [n for n, kind in kinds.items() if isinstance(kind, (T.IntegerType, T.DoubleType))]
    whole = silver.agg(F.count("*").alias("rows"), F.count_if(F.col("closed_date") < F.col("created_date")).alias("early"),
                       *(F.count_if(F.col(n).isNull()).alias(f"nulls_{n}") for n in kinds),
                       *(f(F.col(n)).cast("double").alias(f"{f.__name__}_{n}") for n in numbers for f in (F.min, F.max)))
    none = F.lit(None).cast("double")
    facts = F.explode(F.array(*(F.struct(
        F.lit(n).alias("name"), F.col(f"nulls_{n}").alias("nulls"),
        (F.col(f"min_{n}") if n in numbers else none).alias("min_value"),
        (F.col(f"max_{n}") if n in numbers else none).alias("max_value")) for n in kinds)))
    texts = F.col("name").isin([n for n, kind in kinds.items() if kind == T.StringType()])
    columns = whole.select("rows", facts.alias("_")).select("rows", "_.*").join(_values(silver), "name", "left").select(
        F.lit("column").alias("section"), "name", "rows", "nulls", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
        "min_value", "max_value", F.when(texts, F.coalesce("top_values", F.array().cast("array<string>"))).alias("top_values"))
    days = silver.groupBy(S.PARTITION_COLUMN).agg(F.count("*").alias("rows")).select(
        F.lit("partition").alias("section"), F.date_format(S.PARTITION_COLUMN, "yyyy-MM-dd").alias("name"), "rows")
    check = whole.select(F.lit("check").alias("section"), F.lit("closed_before_created").alias("name"), F.col("early").alias("rows"))
    return (columns.unionByName(days, allowMissingColumns=True).unionByName(check, allowMissingColumns=True)
            .to(T.StructType.fromDDL(REPORT)))


def warn_about_fields(pages: DataFrame, report: DataFrame) -> list[str]:
    """Source fields that the landed pages lack, or that hold nothing in any
    Silver row; each is logged as a warning."""
    absent = missing_fields(pages, S.RAW_FIELDS)
    rows = report.where("section = 'column' and rows > 0 and nulls = rows").select("name").collect()
    empty = sorted({r["name"] for r in rows} & set(S.RAW_FIELDS) - set(absent))
    for name in absent:
        log.warning("source field %s is absent from the landed pages", name)
    for name in empty:
        log.warning("source field %s has no value in any row", name)
    return [*absent, *empty]
