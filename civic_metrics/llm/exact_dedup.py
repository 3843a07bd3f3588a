"""Skew-resistant exact deduplication using only DataFrame functions.

Duplicates are aggregated in three stages: per task, per digest and salt, and across salts. The full content is part of
the grouping key at every stage, so digest collisions never cause false matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
)

from civic_metrics.functions.text import or_empty
from civic_metrics.llm.frames import broadcast_if_small, deduplicate_by_key, steps
from civic_metrics.operators.joins import join_dimension
from civic_metrics.storage import materialize

Transform = Callable[[Column], Column]

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
IRREGULAR_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"


def single_spaced(text: Column) -> Column:
    """Collapse each run of ASCII whitespace in `text` to one space, including leading and trailing runs."""
    return regexp_replace(text, IRREGULAR_SPACE, " ")


def sha256(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded `content`."""
    return unhex(sha2(content, 256))


def exact_duplicate_groups(
    docs: DataFrame,
    normalise: Transform = single_spaced,
    digest: Transform = sha256,
    salts: int = 1024,
) -> DataFrame:
    """Group documents by normalised text.

    Returns one row per document with `doc_id`, `keep_id` (the lowest id in its group), `group_size`, `kept` and
    `digest`.

    Null text is treated as empty, and texts are compared in full regardless of length. Rows with a null id are dropped
    and the rest are deduplicated by id. Other columns are not read, and empty input returns no rows. Neither the number
    of `salts` nor `digest` collisions affect the groups.
    """
    if salts < 1:
        raise ValueError("There must be at least one salt.")
    docs = deduplicate_by_key(docs.select(col("doc_id").cast("long"), "text"))

    def normalise_and_hash(rows: DataFrame) -> DataFrame:
        normalised = rows.select("doc_id", normalise(or_empty("text")).alias("content"))
        return normalised.withColumn("digest", digest(col("content")))

    with steps(docs.sparkSession, "exact-duplicates") as save:
        digests = save(normalise_and_hash(docs).drop("content"))
        duplicate_digests = save(_duplicate_digests(digests))
        candidate_ids = save(
            join_dimension(digests, duplicate_digests, ["digest"], "left_semi").select(
                "doc_id"
            )
        )
        # A document with a unique digest cannot have duplicates, so avoid shuffling its text.
        unique_docs = join_dimension(
            digests, duplicate_digests, ["digest"], "left_anti"
        ).withColumn("content", lit(""))
        rows = normalise_and_hash(
            docs.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi")
        ).unionByName(unique_docs)
        groups = save(aggregate_duplicates(rows, salts))

        # If there are no digest collisions, the digest alone is a sufficient join key.
        if _duplicate_digests(groups).isEmpty():
            members = join_dimension(digests, groups, ["digest"], "inner")
        else:
            members = join_dimension(rows, groups, ["digest", "content"], "inner")
        is_canonical = (col("doc_id") == col("keep_id")).alias("kept")
        return materialize(
            members.select("doc_id", "keep_id", "group_size", is_canonical, "digest"),
            "exact-duplicates",
        )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Transform = single_spaced
) -> DataFrame:
    """Keep the document with the lowest id in each of the `exact_duplicate_groups`, with all its columns unchanged."""
    duplicate_ids = (
        exact_duplicate_groups(docs, normalise).where(~col("kept")).select("doc_id")
    )
    packed = deduplicate_by_key(docs).select("doc_id", struct("*").alias("doc"))
    return packed.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").select(
        "doc.*"
    )


def aggregate_duplicates(rows: DataFrame, salts: int) -> DataFrame:
    """Group `rows` by `digest` and `content`, returning the lowest `doc_id` as `keep_id` and the `group_size`.

    The salt is derived from the partition id, so partial aggregation emits one row per distinct text per task. For a
    text that appears in each of a million tasks, a thousand salts limit each group to a thousand rows.
    """
    salted = rows.withColumn("salt", spark_partition_id() % salts).groupBy(
        "digest", "salt", "content"
    )
    partial_aggregates = salted.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    return partial_aggregates.groupBy("digest", "content").agg(
        F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )


def _duplicate_digests(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").count().where(col("count") > 1).select("digest")
