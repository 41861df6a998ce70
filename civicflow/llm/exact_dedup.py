"""Exact duplicates: group by a 128-bit hash of the text, compare the bytes
inside every group, and keep the row with the smallest id.

Texts are equal when they match after each run of ASCII white space becomes
one space.  Null counts as the empty text, so null and empty texts form one
group.  Rows without an id come after all others; a group of such rows has a
null ``keep_id`` and all its rows count as kept.  A row that repeats another
one, id included, gets the same answer as that row; ``drop_duplicates``
leaves one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.text import GAP, documents, stored


def _normalised(docs: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.coalesce("text", F.lit("")), GAP, " ")
    return docs.select("doc_id", text.alias("text"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its id, the id that stays for its text, the size
    of its group, whether it stays, and the SHA-256 of its text.

    The aggregate's key is the hash together with the text, so groups hold
    byte-equal texts only, and a text with very many copies leaves each task
    as one row.  Rows find their group by the hash alone; only where two
    texts share a hash are the texts themselves joined.
    """
    rows = _normalised(docs)
    hashed = rows.withColumn("hash", F.unhex(F.md5("text")))
    groups = (hashed.groupBy("hash", "text")
              .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    by_hash = stored(groups.groupBy("hash").agg(
        F.count("*").alias("texts"), F.min("keep_id").alias("keep_id"),
        F.max("group_size").alias("group_size")), "text-hashes")
    digests = rows.select("doc_id", F.unhex(F.md5("text")).alias("hash"), F.sha2("text", 256).alias("text_sha256"))
    found = digests.join(by_hash.filter("texts = 1").drop("texts"), "hash")
    shared = by_hash.filter("texts > 1").select("hash")
    if not shared.isEmpty():
        clashing = hashed.join(shared, "hash")
        own = (clashing.groupBy("hash", "text")
               .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
        found = found.unionByName(
            clashing.join(own, ["hash", "text"]).withColumn("text_sha256", F.sha2("text", 256)).drop("text"))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, all columns as they were."""
    groups = duplicate_groups(docs)
    groups = stored(groups.groupBy("doc_id", "text_sha256", "kept").agg(F.count("*").alias("copies")), "duplicates")
    sha = F.sha2(F.regexp_replace(F.coalesce(docs["text"], F.lit("")), GAP, " "), 256)

    def same_row(other: DataFrame):
        return docs["doc_id"].eqNullSafe(other["doc_id"]) & (sha == other["text_sha256"])

    # Rows that are neither dropped nor repeated, then one of each repeated row.
    odd = groups.filter("not kept or copies > 1")
    single = docs.join(odd, same_row(odd), "left_anti")
    repeated = groups.filter("kept and copies > 1")
    if repeated.isEmpty():
        return single
    again = docs.join(repeated, same_row(repeated), "left_semi")
    # Packed into one column, the row's own names cannot clash with the hash.
    packed = again.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).groupBy(
        F.sha2(F.regexp_replace(F.coalesce("row.text", F.lit("")), GAP, " "), 256)).agg(F.first("row").alias("row"))
    return single.unionByName(packed.select("row.*"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for every text of the documents table."""
    return duplicate_groups(documents(spark, root))
