"""Near-duplicate detection using SuperMinHash LSH, exact Jaccard verification and union-find.

Buckets are never expanded into all pairs. Documents with identical shingle sets are deduplicated first. Each bucket
member is then compared only with the bucket's leader, which resolves most buckets regardless of size. If the remaining
members still span several groups, a prefix filter prunes those with too much unique text, and the rest are compared
with the best candidate that shares their rarest shingles. Any remaining cross-group pairs in a bucket are checked last.
At every stage, texts are joined only to the pairs that pass `parity_filter`, which has no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    max_by,
    row_number,
    struct,
)

from civic_metrics.llm.arrays import RaggedArray, struct_array
from civic_metrics.llm.frames import (
    SaveFn,
    broadcast_if_small,
    map_texts,
    deduplicate_by_key,
    steps,
    text_udf,
)
from civic_metrics.llm.parity_filter import (
    find_candidate_pairs,
    parity_sketches,
    filter_candidate_pairs,
)
from civic_metrics.llm.superminhash import (
    band_keys,
    rows_per_band,
    shingle_sets,
    compute_signatures,
)
from civic_metrics.llm.union_find import group_links
from civic_metrics.operators.joins import join_dimension
from civic_metrics.operators.ordering import keep_first
from civic_metrics.storage import materialize

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, bands array<long>, parity binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.

    The LSH bands are sized so that a pair exactly at the threshold is missed with a probability of about `miss_rate`.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs a word."
            )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the minimum ID in the connected component, and `kept` is true for the document with that ID.
    A text shorter than the shingle size has one shingle. A null or wordless text has none and never matches. Rows with
    a null ID are dropped, the rest are deduplicated by ID, and other columns are ignored.
    """
    docs = deduplicate_by_key(docs.select(col("doc_id").cast("long"), "text"))
    sketch_udf = text_udf(partial(_sketch, similarity=similarity), SKETCH_SCHEMA)
    with steps(docs.sparkSession, "near-duplicates") as save:
        sketches = save(
            docs.select("doc_id", sketch_udf("text").alias("sketch")).select(
                "doc_id", "sketch.*"
            )
        )
        by_fingerprint = sketches.where(col("n_shingles") > 0).groupBy("fingerprint")
        representatives = by_fingerprint.agg(
            F.min("doc_id").alias("doc_id"), first("bands").alias("bands")
        )
        buckets = save(_shared_buckets(representatives))
        candidate_ids = broadcast_if_small(save(buckets.select("doc_id").distinct()))
        parities = sketches.selectExpr(
            "doc_id", "n_shingles AS size", "parity AS sketch"
        )
        texts, parities = (
            save(df.join(candidate_ids, "doc_id", "left_semi"))
            for df in (docs, parities)
        )

        non_leaders = buckets.where(col("doc_id") != col("leader"))
        leader_pairs = (
            non_leaders.select("doc_id", "leader").toDF("left", "right").distinct()
        )
        leader_pairs = save(
            filter_candidate_pairs(leader_pairs, parities, similarity.percent)
        )
        groups = group_links(_confirm(leader_pairs, texts, similarity))
        unresolved = save(_unresolved_buckets(non_leaders, groups))
        merges = (
            []
            if unresolved.isEmpty()
            else _merge_across_groups(unresolved, texts, parities, similarity, save)
        )

        members = join_dimension(
            sketches.drop("bands"),
            by_fingerprint.agg(F.min("doc_id").alias("first")),
            ["fingerprint"],
        )
        members = members.select(
            "doc_id", "n_shingles", coalesce("first", "doc_id").alias("component_id")
        )
        for root_mapping in (groups, *merges):
            members = _map_to_roots(members, "component_id", root_mapping)
        return materialize(
            members.withColumn("kept", col("doc_id") == col("component_id")),
            "near-duplicates",
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum ID in each of the `near_duplicate_groups`, preserving all columns."""
    duplicate_ids = (
        near_duplicate_groups(docs, similarity).where(~col("kept")).select("doc_id")
    )
    keyed_docs = deduplicate_by_key(docs).select("doc_id", struct("*").alias("doc"))
    return keyed_docs.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    ).select("doc.*")


def _sketch(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    sets = shingle_sets(texts, similarity.shingle_words)
    bands = band_keys(
        compute_signatures(sets),
        rows_per_band(similarity.percent / 100, similarity.miss_rate),
    )
    return struct_array(
        n_shingles=sets.lengths,
        fingerprint=pa.array(
            [xxhash.xxh3_128_digest(row) for row in sets.rows()], pa.binary()
        ),
        bands=RaggedArray.of_lengths(
            bands.ravel(), np.full(len(bands), bands.shape[1])
        ).to_lists(),
        parity=parity_sketches(sets),
    )


def _shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return `band`, `doc_id` and `leader` (the bucket's minimum ID) for each member of a multi-document bucket."""
    members = sketches.select("doc_id", explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    return join_dimension(
        members, buckets.where(col("size") > 1).drop("size"), ["band"], "inner"
    )


def _confirm(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the (`left`, `right`) ID pairs whose full shingle sets meet the Jaccard threshold."""
    joined = pairs
    for side in ("left", "right"):
        joined = join_dimension(
            joined,
            texts.select(col("doc_id").alias(side), col("text").alias(f"{side}_text")),
            [side],
        )
    is_similar_udf = text_udf(partial(_are_similar, similarity=similarity), "boolean")
    return joined.where(is_similar_udf("left_text", "right_text")).select(pairs.columns)


def _are_similar(
    left: pa.Array, right: pa.Array, similarity: SimilarityConfig
) -> pa.Array:
    texts = pa.concat_arrays([left, right]).dictionary_encode()
    sets = list(shingle_sets(texts.dictionary, similarity.shingle_words).rows())
    indices = texts.indices.to_pylist()

    def is_similar(left_set: np.ndarray, right_set: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left_set, right_set, assume_unique=True))
        return 100 * overlap >= similarity.percent * (
            len(left_set) + len(right_set) - overlap
        )

    pairs = zip(indices, indices[len(left) :])
    return pa.array([is_similar(sets[i], sets[j]) for i, j in pairs], pa.bool_())


def _map_to_roots(rows: DataFrame, column: str, groups: DataFrame) -> DataFrame:
    """Replace each ID in `column` with its root in `groups`, leaving unmatched IDs unchanged."""
    joined = join_dimension(rows, groups.withColumnRenamed("node", column), [column])
    return joined.withColumn(column, coalesce("root", column)).select(rows.columns)


def _unresolved_buckets(non_leaders: DataFrame, groups: DataFrame) -> DataFrame:
    """Return `band`, `doc_id` and `group` for buckets containing groups not yet compared with each other."""
    members = _map_to_roots(
        non_leaders.select("band", "doc_id", col("doc_id").alias("group")),
        "group",
        groups,
    )
    mixed_buckets = (
        members.groupBy("band")
        .agg((F.min("group") < F.max("group")).alias("mixed"))
        .where("mixed")
    )
    return join_dimension(members, mixed_buckets, ["band"], "left_semi")


def _merge_across_groups(
    buckets: DataFrame,
    texts: DataFrame,
    parities: DataFrame,
    similarity: SimilarityConfig,
    save: SaveFn,
) -> list[DataFrame]:
    """Merge groups that match within the unresolved `buckets`. Returns group-to-root mappings to apply in order."""
    shingle_size = similarity.shingle_words
    merges = []
    texts = save(texts.join(buckets.select("doc_id", "group").distinct(), "doc_id"))

    def merge_groups(pairs: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
        """Merge the groups of confirmed `pairs`, and remap the group IDs in the given `columns` of `rows`."""
        if not (pairs := save(pairs)).isEmpty():
            merges.append(
                group_links(
                    _confirm(pairs, texts, similarity).select(
                        "left_group", "right_group"
                    )
                )
            )
            for column in columns:
                rows = _map_to_roots(rows, column, merges[-1])
        return rows

    shingles = map_texts(
        texts,
        partial(_explode_shingles, size=shingle_size),
        "doc_id long, group long, size long, shingle long",
    )
    prefixes = save(_prefix_shingles(save(shingles), similarity.percent))
    if prefixes.isEmpty():
        return merges
    members = buckets.join(
        parities.join(prefixes.select("doc_id").distinct(), "doc_id"), "doc_id"
    )
    best_pairs = filter_candidate_pairs(
        _best_candidate_pairs(prefixes), parities, similarity.percent
    )
    candidates = save(
        find_candidate_pairs(
            save(merge_groups(best_pairs, members, "group")), similarity.percent
        )
    )
    if not candidates.isEmpty():
        # One match is enough to merge two groups, so verify their remaining pairs only if the closest pair fails.
        closest = keep_first(
            candidates,
            ["left_group", "right_group"],
            struct("distance", "left", "right"),
        )
        remaining = merge_groups(
            closest,
            candidates.join(closest, ["left", "right"], "left_anti"),
            "left_group",
            "right_group",
        )
        merge_groups(remaining.where("left_group != right_group"), remaining)
    return merges


def _explode_shingles(batch: pa.RecordBatch, size: int) -> dict:
    sets = shingle_sets(batch["text"], size)
    row_indices = sets.owners
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "group": batch["group"].take(row_indices),
        "size": sets.lengths[row_indices],
        "shingle": sets.values.view(np.int64),
    }


def _prefix_shingles(shingles: DataFrame, percent: int) -> DataFrame:
    """Return each document's prefix: the shingles that could be the rarest it shares with a match in another group.

    With a document's cross-group shingles sorted by ascending frequency, the overlap is at most the number of shingles
    from the current one onward (Xiao et al., 2008). `room` is the largest candidate size for which that overlap meets
    the threshold. A document with a lot of unique text around a shared passage has no prefix shingles.
    """
    is_shared = (F.min("group") < F.max("group")).alias("common")
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(count("*").alias("uses"), is_shared)
        .where("common")
        .drop("common")
    )
    max_overlap = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("uses"), desc("shingle"))
    )
    ranked = join_dimension(shingles, shared_shingles, ["shingle"], "inner").withColumn(
        "reach", max_overlap.cast("long")
    )
    max_candidate_size = expr(f"{100 + percent} * reach DIV {percent} - size").alias(
        "room"
    )
    prefixes = ranked.where(100 * col("reach") >= percent * col("size"))
    return prefixes.select("shingle", "group", "doc_id", "size", max_candidate_size)


def _best_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair each document with the candidate that has the most slack per prefix shingle (at most one pair per row).

    Duplicates that did not match their bucket's leader join their group here, avoiding a comparison with every member.
    """
    slack = struct(col("room") - col("size"), "doc_id")
    best_candidates = prefixes.groupBy("shingle").agg(
        max_by(struct("*"), slack).alias("partner")
    )
    joined = join_dimension(prefixes, best_candidates, ["shingle"], "inner")
    eligible = joined.where(
        "group != partner.group AND size <= partner.room AND partner.size <= room"
    )
    pairs = eligible.select("doc_id", "partner.doc_id", "group", "partner.group")
    return pairs.toDF("left", "right", "left_group", "right_group").distinct()
