"""Soft-membership mixing: rates at which documents enter a training set so
that its tokens are spread over domains in given shares.

A classifier trained on labelled documents gives each document a probability
for every domain, and its words count towards the domains in that
proportion.  One non-negative rate is then fitted to each document: the
expected words by domain match the targets, with rates no further from one
than that needs.  This is a least-squares fit by projected gradient steps.  All steps
together pull a rate by an amount for each domain, weighted by the document's
probabilities; the projection keeps it from falling below zero.  Steps are
scaled for each domain, so that a rare one gets as close as the others.
Documents with the same probabilities share a rate, so each step runs
over their sums.  Targets that no rates reach are met as nearly as possible.

The features are words that tell the domains apart, and marks for
symbols and length.  A null or blank text has no words and keeps the rate
that its prior probabilities give it.  Labels that are null are not learned
from; a target for a domain that no label names has no effect.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.quality_rules import bound
from civicflow.llm.text import documents, stored, words

TARGETS = {"good": 0.90, "poor": 0.07, "toxic": 0.03}
LABELLED_DOCS = 20_000  # documents that the classifier learns from, about
FEATURES = 96  # that it looks at
GRID = 64  # probabilities are multiples of 1 / GRID
TOLERANCE = 1e-6  # distance of a domain from its target, as a share of all words
SYMBOLS = "!#$%&*|"
TIE = 1e-9  # weight of the pulls; it only decides where the targets leave a choice


def features(text: Column, tokens: Column) -> Column:
    """Words of a text, and its marks; they may repeat."""
    symbols = sum((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in SYMBOLS), F.lit(0))
    return F.concat(tokens, F.array_compact(F.array(
        F.when(10 * symbols > F.size(tokens), F.lit("<symbols>")), F.when(F.size(tokens) < 20, F.lit("<short>")))))


def learn(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCS) -> tuple[list[str], dict[str, list[float]]]:
    """Domains, and for each feature the logarithms of its odds by domain;
    the entry for the empty string holds those of a text with no feature.

    ``labels`` has ``doc_id`` and ``domain``.  About ``most`` of its rows are
    used, chosen by a hash of the id."""
    known = labels.filter("domain is not null").select("doc_id", "domain").dropDuplicates(["doc_id"])
    part = F.pmod(F.xxhash64("doc_id", F.lit("domain")), F.lit(1_000_000)) / 1_000_000
    sample = known.filter(part < most / max(known.count(), 1))
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                  .select("domain", F.array_distinct(bound(words(F.col("text")), lambda t: features(
                      F.coalesce("text", F.lit("")), t))).alias("features")), "labelled-features")
    sizes = {r["domain"]: r["count"] for r in rows.groupBy("domain").count().collect()}
    domains = sorted(sizes)
    if not domains:
        return [], {}
    counts = rows.select("domain", F.explode("features").alias("feature")).groupBy("feature").agg(
        *(F.count_if(F.col("domain") == d).alias(f"n{k}") for k, d in enumerate(domains)))
    share = [(F.col(f"n{k}") + 0.5) / (sizes[d] + 1) for k, d in enumerate(domains)]
    # How far the shares of the domains lie apart, in standard errors.
    apart = F.greatest(*share, F.lit(0)) - F.least(*share, F.lit(1))
    total = sum((F.col(f"n{k}") for k in range(len(domains))), F.lit(0))
    best = counts.filter(total >= 5).orderBy(F.desc(apart / F.sqrt(total)), "feature").limit(FEATURES).collect()
    base = [math.log(sizes[d] / sum(sizes.values())) for d in domains]
    odds = {}
    for row in best:
        p = [(row[f"n{k}"] + 0.5) / (sizes[d] + 1) for k, d in enumerate(domains)]
        odds[row["feature"]] = [math.log(x) - math.log(1 - x) for x in p]
        base = [b + math.log(1 - x) for b, x in zip(base, p)]
    return domains, odds | {"": base}


def memberships(text: Column, tokens: Column, odds: dict[str, list[float]]) -> Column:
    """Probability of each domain, in the order of the domains."""
    names = [f for f in odds if f]
    vector = {f: F.array(*map(F.lit, odds[f])) for f in odds}
    if not names:
        present = F.array().cast("array<string>")
        table = F.create_map(F.lit(""), vector[""])
    else:
        present = F.array_intersect(features(text, tokens), F.array(*map(F.lit, names)))
        table = F.create_map(*(x for f in names for x in (F.lit(f), vector[f])))
    logs = F.aggregate(present, vector[""], lambda total, f: F.zip_with(total, table[f], lambda a, b: a + b))
    parts = bound(logs, lambda v: F.transform(v, lambda x: F.exp(x - F.array_max(v))))
    return bound(parts, lambda v: F.transform(v, lambda x: x / F.aggregate(v, F.lit(0.0), lambda a, b: a + b)))


def fit(measure: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]], n: int) -> np.ndarray:
    """The ``n`` pulls at which the convex function that ``measure`` gives, with
    its slope and its curvature along each pull, is least: gradient steps, each
    scaled by the curvature and halved until the value falls enough."""
    pulls = np.zeros(n)
    value, slope, curvature = measure(pulls)
    while np.abs(slope).max() > TOLERANCE:
        way, size = -slope / curvature, 1.0
        while (after := measure(pulls + size * way))[0] > value + 1e-4 * size * (slope @ way):
            size /= 2
            if size < TIE:  # no lower value can be told apart
                return pulls
        pulls = pulls + size * way
        value, slope, curvature = after
    return pulls


def rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``domains`` (probability
    by domain) and ``rate``.  The words that all rates select together are
    as many as ``docs`` has."""
    return _rated(docs, labels, targets, ["doc_id"]).select("row.doc_id", "n_words", "domains", "rate")


def _rated(docs: DataFrame, labels: DataFrame, targets: dict[str, float], columns: list[str]) -> DataFrame:
    """As ``rates``, with the named columns of each row in ``row``."""
    row = F.struct(*columns).alias("row")
    domains, odds = learn(docs, labels)
    if not domains:
        return docs.select(row, F.size(words(F.col("text"))).cast("long").alias("n_words"),
                           F.create_map().cast("map<string,double>").alias("domains"), F.lit(1.0).alias("rate"))

    def cell(p: Column) -> Column:
        # Sums are rounded, not the parts, so that the parts of a cell add up to GRID.
        def upto(k: Column) -> Column:
            return F.round(GRID * F.aggregate(F.slice(p, 1, k), F.lit(0.0), lambda a, b: a + b)).cast("int")
        return F.transform(p, lambda _, k: upto(k + 1) - upto(k))

    found = bound(words(F.col("text")), lambda t: F.struct(F.size(t).cast("long").alias("n_words"), bound(
        memberships(F.coalesce("text", F.lit("")), t, odds), cell).alias("cell")))
    members = stored(docs.select(row, found.alias("_")).select("row", "_.*"), "memberships")
    cells = members.groupBy("cell").agg(F.sum("n_words").alias("n"))
    total = cells.agg(F.sum("n")).first()[0] or 1
    cells = stored(cells.coalesce(1), "membership-cells")
    wanted = np.array([targets.get(d, 0.0) for d in domains])
    wanted = wanted / (wanted.sum() or 1)
    part = [F.col("cell")[k] / GRID for k in range(len(domains))]

    def rate(pulls: np.ndarray) -> Column:
        return F.greatest(F.lit(0.0), sum((float(x) * p for x, p in zip(pulls, part)), F.lit(1.0)))

    def measure(pulls: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        share, chosen = F.col("n") / total, F.col("rate")
        found = cells.withColumn("rate", rate(pulls)).agg(
            F.sum(share * chosen * chosen), *(F.sum(share * chosen * p) for p in part),
            *(F.sum(F.when(chosen > 0, share * p * p).otherwise(0.0)) for p in part)).first()
        square, *sums = (x or 0.0 for x in found)
        curvature = TIE + np.array(sums[len(domains):])
        return (square / 2 - wanted @ pulls + TIE / 2 * pulls @ pulls,
                np.array(sums[:len(domains)]) - wanted + TIE * pulls, curvature)

    best = rate(fit(measure, len(domains)))
    chosen = cells.agg(F.sum(best * F.col("n")) / total).first()[0] or 1.0  # not 1 if the targets are out of reach
    fitted = F.broadcast(cells.select("cell", (best / chosen).alias("rate")))  # at most the cells of the grid
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), F.transform("cell", lambda p: p / GRID))
    return members.join(fitted, "cell").select("row", "n_words", named.alias("domains"), "rate")


def label_domains(labels: DataFrame) -> DataFrame:
    """Domain of each labelled document: toxic, or good or poor by quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain"))


def mixed(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """``docs`` with every row as often as its rate says: the whole part for
    certain, the rest with that probability, by a hash of the id and the text.

    Each row is decided by itself: ids may be null or occur again."""
    draw = F.pmod(F.xxhash64("row.doc_id", "row.text", F.lit("mixing")), F.lit(1_000_000)) / 1_000_000
    times = F.floor(F.col("rate") + draw).cast("int")
    chosen = _rated(docs, labels, targets, docs.columns).select("row", times.alias("times")).filter("times > 0")
    return chosen.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rate of every document for a mixture of good, poor and toxic text."""
    return rates(documents(spark, root), label_domains(spark.read.parquet(f"{root}/labels.parquet")))
