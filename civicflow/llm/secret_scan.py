"""Secrets in documents: a random forest removes the false positives among
long random-looking strings.

A candidate is a run of at least 16 letters, digits and ``+/_-`` with both a
digit and a letter, and the ``=`` that pad its end.  In ``name=value`` the
name and the value are runs of their own.  The forest looks at its length, its
changes between kinds of characters, how much of it is dictionary words,
whether the path of its document speaks of tests, and what stands next to it.
It learns from labelled findings, which ``candidates`` takes from labelled
texts.

Null and blank texts have no candidates.  A document has one row for each
candidate that counts as a secret; repeated strings have one row each.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = r"[A-Za-z0-9+/_\-]"
CANDIDATE = rf"(?<!{RUN})(?=[+/_\-A-Za-z]*[0-9])(?=[+/_\-0-9]*[A-Za-z]){RUN}{{16,}}+(?:={{1,2}}(?![A-Za-z0-9+/_=\-]))?"
AROUND = 40  # characters on either side that are looked at
MIN_PROBABILITY = 0.5
LABELLED_FINDINGS = 20_000
FEATURES = ["length", "transitions", "dictionary", "hex", "test_path", "secret_words", "plain_words", "assigned", "quoted",
            "name", "alone"]
SECRET_WORDS = "token|secret|password|passwd|pwd|credential|auth|bearer|private|api.?key|access.?key"
PLAIN_WORDS = "commit|checksum|digest|hash|sha|md5|uuid|guid|revision|build|order|invoice|file|image|version|example"
DICTIONARY = ("access account address archive backup branch build client commit config content data default document error "
              "example export feature file final header image import index invoice item link list local log main master message "
              "model name number order page part path photo picture product public record release report request sample "
              "screenshot section server session source state system table test text update user version video").split()


def candidates(docs: DataFrame, path: str | None = None, *also: str) -> DataFrame:
    """``doc_id``, ``path``, ``place`` among the text's candidates,
    ``candidate``, the text ``before`` and ``after`` it, and the columns named
    in ``also``.  ``path`` names the column with the documents' paths."""
    # A line break in front, so that a candidate which starts the text also
    # starts a piece: every piece but the first starts with one.
    pieces = F.split(F.concat(F.lit("\n"), F.coalesce("text", F.lit(""))), f"(?={CANDIDATE})")

    def joined(start: Column, stop: Column) -> Column:
        return F.array_join(F.slice("pieces", start + 1, stop - start), "")

    # A piece before another has 17 characters at least, so three hold what is looked at.
    each = F.transform(F.sequence(F.lit(1), F.size("pieces") - 1), lambda k: F.struct(
        k.alias("place"), F.substring(
            joined(F.greatest(k - 3, F.lit(0)), k).substr(F.when(k > 3, 1).otherwise(2), F.lit(2**31 - 1)), -AROUND, AROUND).alias("before"),
        F.get("pieces", k).alias("piece"), F.substring(joined(k + 1, k + 4), 1, AROUND).alias("next")))
    rows = (docs.select("doc_id", (F.col(path) if path else F.lit("")).cast("string").alias("path"), *also, pieces.alias("pieces"))
            .filter(F.size("pieces") > 1).select("doc_id", "path", *also, F.explode(each).alias("_"))
            .select("doc_id", "path", *also, "_.*"))
    found = rows.withColumn("candidate", F.regexp_extract(F.concat("piece", F.substring("next", 1, 1)), f"^{CANDIDATE}", 0))
    return found.select("doc_id", "path", "place", "candidate", "before", F.expr(
        f"substring(concat(substring(piece, length(candidate) + 1, {AROUND}), next), 1, {AROUND})").alias("after"), *also)


def with_features(found: DataFrame) -> DataFrame:
    """Numbers that the forest decides by, for findings with ``candidate``,
    ``path``, ``before`` and ``after``; a null counts as an empty text."""
    candidate, before, after, path = (F.coalesce(c, F.lit("")) for c in ("candidate", "before", "after", "path"))

    def yes(c: Column) -> Column:
        return c.cast("double")

    parts = F.filter(F.split(F.lower(candidate), "[^a-z]+"), lambda w: w.isin(DICTIONARY))
    changes = F.regexp_count(candidate, F.lit("(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Za-z])|(?<=[0-9])(?=[^0-9])"))
    size = F.greatest(F.length(candidate), F.lit(1))
    return found.withColumns({
        "length": F.length(candidate).cast("double"), "transitions": changes / size,
        "dictionary": F.length(F.array_join(parts, "")) / size,
        "hex": yes(candidate.rlike("^[0-9a-f]+$")), "test_path": yes(F.lower(path).rlike("test|example|fixture|mock")),
        "secret_words": yes(F.lower(before).rlike(SECRET_WORDS)),
        "plain_words": yes(F.lower(F.concat_ws(" ", before, after)).rlike(PLAIN_WORDS)),
        "assigned": yes(before.rlike(r"[=:]\s*[\"']?$")), "quoted": yes(before.rlike("[\"']$") & after.rlike("^[\"']")),
        # Something is assigned to it; or its text has nothing else.
        "name": yes(F.concat(candidate, after).rlike(rf"^{RUN}+(=| = |: )[\"']?[A-Za-z0-9]")),
        "alone": yes(F.concat(before, after).rlike(r"^\s*$"))})


def train(findings: DataFrame, most: int = LABELLED_FINDINGS) -> PipelineModel:
    """Fit the forest to at most about ``most`` findings with ``is_secret``."""
    known = findings.filter("is_secret is not null")
    part = F.pmod(F.xxhash64("candidate", "before"), F.lit(1_000_000)) / 1_000_000
    known = known.filter(part < most / max(known.count(), 1))
    rows = with_features(known).withColumn("label", F.col("is_secret").cast("double"))
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            RandomForestClassifier(numTrees=30, maxDepth=6, seed=5)]).fit(rows)


def secrets(docs: DataFrame, findings: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id``, ``place`` among the document's candidates, ``secret`` and
    ``probability``, learned from the labelled ``findings``."""
    found = candidates(docs, path)
    if findings.filter("is_secret is not null").isEmpty():  # nothing to learn from, so nothing counts as a secret
        return found.select("doc_id", "place", F.col("candidate").alias("secret"), F.lit(0.0).alias("probability")).limit(0)
    scored = train(findings).transform(with_features(found))
    return (scored.withColumn("probability", vector_to_array("probability")[1]).filter(F.col("probability") >= MIN_PROBABILITY)
            .select("doc_id", "place", F.col("candidate").alias("secret"), "probability"))
