"""Queries that apply the corpus operators to full tables, read from a data directory or passed as DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    crc32,
    expr,
    format_string,
    get,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    transform,
)

from civic_metrics.llm.exact_dedup import exact_duplicate_groups
from civic_metrics.llm.language import identify_languages, learn_languages
from civic_metrics.llm.manifest import write_manifest
from civic_metrics.llm.merkle_forest import proof_siblings
from civic_metrics.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from civic_metrics.llm.packing import pack_documents
from civic_metrics.llm.periodic_runs import collapse_periodic_runs
from civic_metrics.llm.piece_table import PieceTable
from civic_metrics.llm.quality import evaluate_documents
from civic_metrics.llm.sentence_dedup import remove_repeated_sentences
from civic_metrics.llm.sentence_pieces import decode_ids, encode_documents
from civic_metrics.llm.suffix_dedup import remove_repeated_bytes
from civic_metrics.llm.tables import read_corpus_table, tokenizer_file
from civic_metrics.llm.vector_search import build_index, fixed_point_vectors, search
from civic_metrics.storage import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 75% of documents that are not `held_out`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(
        docs.select("doc_id", "text"), learn_languages(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def sentence_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate sentence spans removed, along with removal counts."""
    docs = remove_repeated_sentences(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return docs.select("doc_id", *_removal_counts(), "text")


def substring_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a hash of its remaining bytes."""
    docs = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        *_removal_counts(),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality measures and filter result, with cutoffs calibrated per language on the labels."""
    evaluated_docs = evaluate_documents(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )
    measure_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated_docs.select(
        "doc_id", *measure_cols, "base_failed", "kept", "failed_rules"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector whose id is divisible by 100."""
    vectors = fixed_point_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    return search(build_index(vectors), vectors.where(col("vec_id") % 100 == 0))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a similarity threshold of 85%."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    pieces = PieceTable(tokenizer_file(PIECE_MODEL))
    encoded_docs = encode_documents(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), pieces
    )
    round_trip = decode_ids("ids", pieces).eqNullSafe(col("text"))
    return encoded_docs.select(
        "doc_id",
        array_size("ids").alias("n_tokens"),
        round_trip.alias("round_trip"),
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 4,096 tokens and return each chunk's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT, keep_of_ids=crc32
    )
    return chunks.withColumnRenamed("ids", "ids_crc32")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalization."""
    groups = exact_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and hashes of its run list and collapsed text."""
    runs = col("runs")
    # Runs are sorted by start and period, so ties on length are broken in that order.
    longest_run = get(
        runs,
        (array_position(runs["length"], array_max(runs["length"])) - 1).cast("int"),
    )
    run_lines = transform(
        runs,
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return (
        collapse_periodic_runs(docs.select("doc_id", "text"))
        .withColumn("longest", longest_run)
        .select(
            "doc_id",
            size(runs).cast("long").alias("n_runs"),
            "longest.*",
            expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
            sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
            sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def manifest_audit(baseline_docs: DataFrame, current_docs: DataFrame) -> DataFrame:
    """Verify `current_docs` against a manifest of `baseline_docs`, including a hash of each document's Merkle proof."""
    results = write_manifest(
        baseline_docs, new_scratch_path(baseline_docs.sparkSession, "manifest")
    ).verify(current_docs)
    proof_hash = sha2(array_join(proof_siblings(col("proof")), ""), 256).alias(
        "proof_sha256"
    )
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof_hash, "folded_root", "verified"
    )


def _removal_counts() -> list[Column]:
    removed_bytes = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return [
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
    ]
