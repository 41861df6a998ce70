"""Requests over time: which version of a request was the newest known one,
and when.

Two orders meet here.  Versions become known one after the other (the landing,
then each fetch), and each has a rank (its last action, then its source, fetch
and feed position).  A version is part of the history if it outranks all that
were known before it, which a running maximum finds whatever order the feed
delivers them in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow import schema as S
from civicflow.functions import micros_between
from civicflow.functions.timecalc import as_ntz
from civicflow.operators.running import running
from civicflow.plans import changes as C

RANK = ("has_action", "action", "source", "fetched", "change_id")


def rank() -> Column:
    """Rank of a version: among versions of one key the greatest is newest."""
    order = dict(zip(RANK, C.version_order()))
    return F.struct(*(column.alias(name) for name, column in order.items()))


def newest_landed(silver: DataFrame, *ties: Column) -> DataFrame:
    """The newest landed row of each request; of rows with the same last action
    the one with the least ``ties``."""
    action = F.col("resolution_action_updated_date")
    first = F.struct(action.isNull(), micros_between(action, as_ntz(dt.datetime(1970, 1, 1))), *ties)
    row = F.struct(*(c for c in silver.columns if c != "unique_key"))
    return silver.groupBy("unique_key").agg(F.min_by(row, first).alias("_")).select("unique_key", "_.*")


def newest_known(versions: DataFrame, *columns: str, chunk: str = "hour") -> DataFrame:
    """One row per request and version that was its newest known one, with the
    period from ``valid_from`` to before ``valid_to`` (null: still) and the
    version's ``columns`` in ``version``.

    A request's versions are cut into a ``chunk`` of time each, so that one with
    very many is spread over tasks.
    """
    # Of versions that became known together, only the newest ever was the newest known.
    known = versions.groupBy("unique_key", F.col("_version_fetched_at").alias("valid_from")).agg(
        F.max(F.struct(rank().alias("rank"), *columns)).alias("version"))
    keys, slot = ["unique_key", "chunk"], F.date_trunc(chunk, "valid_from")
    known = running(known, ["unique_key"], "valid_from", slot, F.col("version.rank"), F.max, "before")
    newest = known.where(F.coalesce(F.col("version.rank") > F.col("before"), F.lit(True))).withColumn("chunk", slot)
    inside, over = Window.partitionBy(*keys).orderBy("valid_from"), Window.partitionBy("unique_key").orderBy("chunk")
    following = newest.groupBy(*keys).agg(F.min("valid_from").alias("start")).select(
        *keys, F.lead("start").over(over).alias("next_chunk"))
    periods = newest.withColumn("next", F.lead("valid_from").over(inside)).join(following, keys)
    return periods.select("unique_key", "valid_from", F.coalesce("next", "next_chunk").alias("valid_to"), "version")


def request_history(silver: DataFrame, changes: DataFrame, landed_at: dt.datetime = S.LANDING_AS_OF,
                    chunk: str = "hour") -> DataFrame:
    """One row per request and version that was its newest known one, with the
    period in which it was.  ``silver`` holds the cleaned landed rows, known
    from ``landed_at``."""
    last = as_ntz(dt.datetime(9999, 1, 1))
    landed = newest_landed(silver, ~F.col("is_closed"), F.coalesce("closed_date", last), F.col("status"))
    landed = C.as_page_versions(landed).withColumn("_version_fetched_at", as_ntz(landed_at))
    versions = landed.unionByName(C.clean_versions(C.change_versions(changes), landed_at))
    periods = newest_known(versions, "_version_change_id", "status", "is_closed", "closed_date", chunk=chunk)
    return periods.select("unique_key", "valid_from", "valid_to", F.col("version._version_change_id").alias("change_id"),
                          "version.status", "version.is_closed", "version.closed_date")
