"""Merkle manifest for a dataset: a root hash that commits to every row, with a short inclusion proof per row.

Each source has a tree over its documents, sorted by ascending ID. The roots of those trees (subroots) are the leaves of
a top-level tree, sorted bytewise by source with nulls first. Text is never shuffled or stored, and no step collects an
entire source, or all sources, on one node.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    sha2,
    struct,
)

from civic_metrics.llm.frames import SaveFn, extend_struct, deduplicate_by_key, steps
from civic_metrics.llm.merkle_forest import (
    PROOF_TYPE,
    TreeShape,
    extract_proofs,
    root_from_proof,
    next_stored_level,
)
from civic_metrics.llm.ranks import index_within_group
from civic_metrics.operators.joins import union_all
from civic_metrics.storage import list_entry_names, materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

SOURCES = "sources"
TOP = "top"
SUMMARY = "summary"

# Type of the leaf key in each forest: a document ID, or the key of a source tree.
MEMBER_TYPES = {SOURCES: "long", TOP: "string"}


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's `fields`, each encoded as `<bytes>:<value>`, or as `-` if null."""

    def encode_field(value: Column) -> Column:
        return coalesce(
            concat(octet_length(value).cast("string"), lit(":"), value), lit("-")
        )

    return sha2(
        concat(*[encode_field(col(name).cast("string")) for name in fields]), 256
    )


@dataclass(frozen=True)
class Manifest:
    """A manifest stored in `folder`. `root` is None if it has no documents."""

    spark: SparkSession
    folder: str
    root: str | None
    shape: TreeShape
    fields: tuple[str, ...]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Manifest:
        """Open an existing manifest. Fails for a partially written manifest, which has no summary."""
        summary = spark.read.parquet(f"{folder}/{SUMMARY}").first()
        return cls(
            spark,
            folder,
            summary.root,
            TreeShape(summary.fan_out, summary.stride),
            tuple(summary.fields),
        )

    def prove(self, requests: DataFrame) -> DataFrame:
        """Add the stored `leaf`, `subroot`, `root` and `proof` for each `doc_id`, overwriting columns with those names.

        These are null for IDs not in the manifest. Rows with a null ID are dropped and the rest are deduplicated by ID.
        Other columns are carried through the shuffles, so they should be small.
        """
        source_levels, top_levels = (
            _read_levels(self.spark, self.folder, forest) for forest in (SOURCES, TOP)
        )
        top_root = top_levels[-1].select(
            "tree", col("digest").alias("root"), array().cast(PROOF_TYPE).alias("proof")
        )
        subroots = extract_proofs(top_levels, top_levels[0], top_root, self.shape)
        subroots = subroots.select(
            col("member").alias("tree"), col("digest").alias("subroot"), "root", "proof"
        )

        keyed_requests = deduplicate_by_key(requests, content="doc_id").select(
            col("doc_id").cast("long").alias("member"), struct("*").alias("request")
        )
        proofs = extract_proofs(
            source_levels,
            keyed_requests.join(source_levels[0], "member"),
            subroots,
            self.shape,
        )
        results = union_all(
            [proofs, keyed_requests.join(source_levels[0], "member", "left_anti")]
        )
        proof_columns = {name: col(name) for name in ("subroot", "root", "proof")}
        return extend_struct(results, "request", leaf=col("digest"), **proof_columns)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify `docs` against the manifest. Returns `doc_id`, the `prove` columns, `folded_root` and `verified`.

        `folded_root` is recomputed from the current row and the stored sibling digests, so it matches the root only if
        the row is unchanged. It is null for unknown IDs. Null and duplicate IDs are handled as in `prove`.
        """
        current_leaves = materialize(
            docs.select("doc_id", leaf_digest(self.fields).alias("present")),
            "present-leaves",
        )
        recomputed = self.prove(current_leaves).withColumn(
            "folded_root", root_from_proof(col("present"), col("proof"))
        )
        is_verified = col("root").isNotNull() & col("folded_root").eqNullSafe(
            col("root")
        )
        return recomputed.withColumn("verified", is_verified).drop("present")

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return every `doc_id` that is in the manifest but not in `docs`."""
        manifest_ids = _read_levels(self.spark, self.folder, SOURCES)[0].select(
            col("member").alias("doc_id")
        )
        return manifest_ids.join(docs.select("doc_id"), "doc_id", "left_anti")


def write_manifest(
    docs: DataFrame,
    folder: str,
    shape: TreeShape = TreeShape(),
    fields: Sequence[str] = FIELDS,
) -> Manifest:
    """Write the manifest of `docs` to a new `folder`, hashing the full `fields` of each row into one leaf.

    Null and empty fields hash differently, and a null source gets its own tree. A tree with a single leaf uses that
    leaf as its root, in both forests. Rows with a null ID are dropped, the rest are deduplicated by ID, and other
    columns are ignored. An empty table has no root. `shape.stride` affects which levels are stored, not the digests.
    """
    spark = docs.sparkSession
    # Encode the source as a non-null key with the same sort order.
    tree_key = coalesce(concat(lit("+"), col("source").cast("string")), lit("")).alias(
        "tree"
    )
    leaves = docs.select(
        tree_key,
        col("doc_id").cast("long").alias("member"),
        leaf_digest(fields).alias("digest"),
    )
    with steps(spark, "manifest") as save:
        subroots = _write_forest(
            deduplicate_by_key(save(leaves), "member", "digest"),
            folder,
            SOURCES,
            shape,
            save,
        )
        top_leaves = subroots.select(
            lit("").alias("tree"), col("tree").alias("member"), "digest"
        )
        top_root = _write_forest(top_leaves, folder, TOP, shape, save)
    settings = {
        "fan_out": shape.fan_out,
        "stride": shape.stride,
        "fields": list(fields),
    }
    summary = top_root.agg(
        F.max("digest").alias("root"),
        *[lit(value).alias(name) for name, value in settings.items()],
    )
    summary.write.parquet(f"{folder}/{SUMMARY}")
    return Manifest.open(spark, folder)


def _write_forest(
    leaves: DataFrame, folder: str, forest: str, shape: TreeShape, save: SaveFn
) -> DataFrame:
    """Write `leaves`, indexed in `member` order per `tree`, and every `stride`th level above. Returns the roots."""

    def write_level(nodes: DataFrame, height: int) -> DataFrame:
        nodes.write.parquet(f"{folder}/{forest}/level-{height:02d}")
        return _read_levels(nodes.sparkSession, folder, forest)[-1]

    level = write_level(index_within_group(leaves, "tree", ["member"], save), 0)
    for level_index in range(
        1, shape.stored_levels(level.agg(F.max("width")).first()[0] or 0) + 1
    ):
        level = write_level(next_stored_level(level, shape), level_index * shape.stride)
    return level


def _read_levels(spark: SparkSession, folder: str, forest: str) -> list[DataFrame]:
    """Read the stored levels, ordered from leaves to root. `member` is only populated for leaves."""
    reader = spark.read.schema(
        f"tree string, index long, width long, digest string, member {MEMBER_TYPES[forest]}"
    )
    return [
        reader.parquet(f"{folder}/{forest}/{name}")
        for name in list_entry_names(spark, f"{folder}/{forest}")
    ]
