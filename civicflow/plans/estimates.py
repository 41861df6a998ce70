"""Estimates for planning: how long requests take when those still open are
counted too, and how many will come in next week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow import schema as S
from civicflow.functions import floor_div, micros_between
from civicflow.functions.timecalc import MICROS_PER_DAY, MICROS_PER_HOUR, as_ntz
from civicflow.operators.running import running
from civicflow.plans.gold import resolution_micros

WEEKS = 4  # weeks whose same weekday a forecast averages


def resolution_survival(silver: DataFrame, as_of: dt.datetime = S.LANDING_AS_OF,
                        hours: tuple[int, ...] = (1, 24, 168)) -> DataFrame:
    """Per agency: its resolved and waiting requests, the estimated share still
    unresolved after some ``hours``, and the median hours to a resolution.

    This is the Kaplan-Meier estimate.  An open request tells that it took at
    least until now.  At each duration at which requests were resolved, the
    share falls by the resolved ones among all that lasted so long.  Equal
    durations are counted first; then both running sums are cut into days, so
    that an agency with most of the requests is spread over tasks.
    """
    resolved = resolution_micros()
    waiting = ~F.col("is_closed") & F.col("closed_date").isNull() & (F.col("created_date") <= as_ntz(as_of))
    spent = F.coalesce(resolved, F.when(waiting, micros_between(F.col("created_date"), as_ntz(as_of))))
    lasted = (silver.select("agency", spent.alias("spent"), resolved.isNotNull().cast("long").alias("resolved"))
              .where("spent is not null").groupBy("agency", "spent")
              .agg(F.count("*").alias("requests"), F.sum("resolved").alias("resolved")))
    totals = lasted.groupBy("agency").agg(F.sum("requests").alias("all_requests"), F.sum("resolved").alias("all_resolved"))

    day = floor_div(F.col("spent"), MICROS_PER_DAY)
    at_risk = running(lasted, ["agency"], "spent", day, F.col("requests"), F.sum, "gone").join(totals, "agency")
    at_risk = at_risk.withColumn("left", F.col("all_requests") - F.coalesce("gone", F.lit(0)))
    # Shares are multiplied as sums of logarithms; where all are resolved nothing is left.
    ends = F.col("resolved") == F.col("left")
    steps = at_risk.where("resolved > 0").withColumns(
        {"fall": F.when(~ends, F.log1p(-F.col("resolved") / F.col("left"))).otherwise(0.0), "ends": ends})
    shares = running(steps, ["agency"], "spent", day, F.col("fall"), F.sum, "fallen").withColumn(
        "share", F.when(F.col("ends"), 0.0).otherwise(F.exp(F.coalesce("fallen", F.lit(0.0)) + F.col("fall"))))
    # The share never rises, so the least one up to a time is the last.
    found = shares.groupBy("agency").agg(
        *(F.min(F.when(F.col("spent") <= h * MICROS_PER_HOUR, F.col("share"))).alias(f"unresolved_{h}h") for h in hours),
        F.min(F.when(F.col("share") <= 0.5 + 1e-9, F.col("spent"))).alias("median"))
    return totals.join(found, "agency", "left").select(
        "agency", F.col("all_requests").alias("requests"), F.col("all_resolved").alias("resolved"),
        *(F.coalesce(f"unresolved_{h}h", F.lit(1.0)).alias(f"unresolved_{h}h") for h in hours),
        (F.col("median") / 1e6 / 3600.0).alias("median_hours"))


def forecast_agency_demand(silver: DataFrame, first_day: dt.date = S.CUTOFF.date(),
                           landed_at: dt.datetime = S.LANDING_AS_OF, weeks: int = WEEKS) -> DataFrame:
    """Requests per agency and day of the coming week, and the same forecast
    for the last week beside what came in.

    A day is forecast as the mean of the same weekday in the ``weeks`` before,
    as far back as ``first_day``; a day without requests counts as 0.  The last
    week is forecast from the weeks before it alone."""
    today = landed_at.date()
    start = today - dt.timedelta(days=7)
    day = F.col("day")
    daily = (silver.groupBy("agency", F.col(S.PARTITION_COLUMN).alias("day")).agg(F.count("*").alias("n"))
             .where(day.between(F.lit(first_day), F.lit(today - dt.timedelta(days=1)))))
    agencies = daily.where(day < F.lit(start)).select("agency").distinct()
    days = agencies.select("agency", F.explode(F.sequence(F.lit(start), F.lit(today + dt.timedelta(days=6)))).alias("day"))
    # Each day counts towards the same weekday of the weeks that follow it.
    later = F.explode(F.transform(F.sequence(F.lit(1), F.lit(weeks)), lambda w: F.date_add("day", 7 * w)))
    behind = F.least(F.lit(weeks), F.floor(F.datediff("day", F.lit(first_day)) / 7))
    expected = daily.select("agency", later.alias("day"), "n").groupBy("agency", "day").agg(F.sum("n").alias("sum"))
    actual = F.when(day < F.lit(today), F.coalesce("n", F.lit(0)))
    return days.join(expected, ["agency", "day"], "left").join(daily, ["agency", "day"], "left").select(
        "agency", "day", (F.coalesce("sum", F.lit(0)) / F.greatest(behind, F.lit(1))).alias("predicted_requests"),
        actual.alias("actual_requests"))
