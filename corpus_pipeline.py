"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes the SparkSession, the previous stage's output, and the directory of the corpus tables. Every stage
except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from civic_metrics.llm.frames import extend_struct
from civic_metrics.llm.near_dedup import drop_near_duplicates
from civic_metrics.llm.packing import pack_documents
from civic_metrics.llm.quality import evaluate_documents
from civic_metrics.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from civic_metrics.llm.secrets import find_secrets, redact_secrets
from civic_metrics.llm.sentence_dedup import remove_repeated_sentences
from civic_metrics.llm.tables import read_corpus_table, tokenizer_file
from civic_metrics.storage import intermediate_tables, scratch_space


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the base quality rules and the per-language thresholds validated against the labels.

    Null and empty texts are dropped. Each row is evaluated independently on its full text, so duplicate rows are all
    kept or all dropped, and a row with a null ID or language can pass. Other columns are unchanged, and empty input
    produces empty output.
    """
    labels_df = read_corpus_table(spark, sf_dir, "labels")
    input_df = _with_original(docs, "doc_id", "text", "lang")
    return (
        evaluate_documents(input_df, labels_df, ["doc_id", "original"])
        .where("kept")
        .select("original.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest ID per connected component.

    Documents are linked if their five-word shingles have at least 80% Jaccard similarity. Null IDs are dropped.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each sentence span. Return one row per ID, even if its text becomes empty."""
    return _apply_edited_text(
        remove_repeated_sentences(_with_original(docs, "doc_id", "text"))
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. Return one row per ID, leaving texts without secrets unchanged."""
    return _apply_edited_text(
        redact_secrets(_with_original(docs, "doc_id", "text"), find_secrets(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs, their checksum and its position in a training sequence.

    A null or empty text yields only the end-of-document token, and long texts are split into chunks. Length ties are
    broken by ID. Null IDs are dropped, rows are deduplicated by ID, and other columns are not read. Empty input
    produces empty output.
    """
    chunks_df = pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT)
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with intermediate_tables(spark, "corpus-pipeline") as save_intermediate:
        for _, stage in cleaning_stages:
            with scratch_space(spark):
                docs = save_intermediate(stage(spark, docs, sf_dir))
        with scratch_space(spark) as save_result:
            return save_result(final_stage(spark, docs, sf_dir), "training-sequences")


def _with_original(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select `required_cols` and nest the full row in `original` to avoid collisions with columns an operator adds."""
    return docs.select(*required_cols, struct("*").alias("original"))


def _apply_edited_text(edited_df: DataFrame) -> DataFrame:
    """Restore the original rows with the edited text, recomputing `n_chars` (if present) where the text changed."""
    updates = {"text": col("text")}
    if "n_chars" in edited_df.schema["original"].dataType.names:
        is_unchanged = col("text").eqNullSafe(col("original.text"))
        updates["n_chars"] = when(is_unchanged, col("original.n_chars")).otherwise(
            length("text")
        )
    return extend_struct(edited_df, "original", **updates)
