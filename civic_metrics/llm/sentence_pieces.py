"""SentencePiece encoding and decoding of whole documents.

Pieces never span word boundaries, so each distinct word in the corpus is segmented once, using the relational lattice
in `piece_lattice`, and documents are encoded by dictionary lookup. Frequent words are broadcast, up to a size limit,
and the remaining words are joined to the documents that contain them.
"""

from __future__ import annotations

import json
from base64 import b64encode
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    floor,
    from_json,
    get,
    lit,
    log2,
    make_valid_utf8,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from civic_metrics.llm.arrays import RaggedArray, hash_strings
from civic_metrics.llm.frames import extend_struct, map_texts, steps, text_udf
from civic_metrics.llm.piece_lattice import segment_words
from civic_metrics.llm.piece_table import SPACE, PieceTable
from civic_metrics.llm.word_table import WordTable, interleave
from civic_metrics.operators.joins import join_dimension
from civic_metrics.storage import materialize

COUNTING_SLICE_BYTES = 2**22

Splitter = Callable[[pa.Array], tuple[RaggedArray, pa.Array]]


def encode_documents(
    docs: DataFrame, pieces: PieceTable, broadcast_bytes: int = 2**26
) -> DataFrame:
    """Add or replace the `ids` column with the token ids of each row's full `text`.

    The ids match the sentencepiece library for words of any length. Ties between unigram paths go to the path with the
    longer last piece. Null text yields null, empty text yields an empty array, and duplicate rows are preserved.
    `broadcast_bytes` does not affect the result.
    """
    spark = docs.sparkSession
    split = _word_splitter(spark, pieces)
    packed_docs = docs.select(
        struct("*").alias("doc"), xxhash64("text").alias("content")
    )
    with steps(spark, "sentence-pieces") as save:
        count_words = partial(_count_words, split=split)
        word_counts = map_texts(
            docs.select("text"),
            count_words,
            "word string, uses long",
            COUNTING_SLICE_BYTES,
        )
        words = word_counts.groupBy("word").agg(
            floor(log2(F.sum("uses"))).alias("magnitude")
        )
        dictionary = save(segment_words(save(words), pieces))
        is_frequent = col("magnitude") >= _min_broadcast_magnitude(
            dictionary, broadcast_bytes
        )
        frequent_bc = spark.sparkContext.broadcast(
            tuple(_collect_word_table(dictionary.where(is_frequent)))
        )
        rare_words = dictionary.where(~is_frequent)
        if rare_words.isEmpty():
            packed_docs = packed_docs.withColumn(
                "rare", lit(None).cast("array<struct<word string, ids array<int>>>")
            )
        else:
            rare_by_text = materialize(
                _rare_words_by_text(docs, rare_words, frequent_bc, split), "rare-words"
            )
            packed_docs = packed_docs.join(rare_by_text, "content", "left")

    encode = text_udf(
        lambda texts, rare: _assemble_token_ids(
            texts, rare, WordTable(*frequent_bc.value), split
        ),
        "array<int>",
    )
    return extend_struct(
        packed_docs,
        "doc",
        ids=when(col("doc.text").isNotNull(), encode("doc.text", "rare")),
    )


def decode_ids(ids: Column | str, pieces: PieceTable) -> Column:
    """Decode an array of token `ids` to the normalised original text, with each U+2581 marker replaced by a space.

    A null array decodes to null. Null, control and out-of-vocabulary ids are skipped, and invalid UTF-8 sequences
    decode to the replacement character.
    """
    # Use a single literal that the optimiser constant-folds into an array. Byte pieces may be invalid UTF-8 until joined.
    surfaces_json = json.dumps(
        [b64encode(surface).decode() for surface in pieces.surfaces()]
    )
    surfaces = from_json(lit(surfaces_json), "array<binary>").cast("array<string>")
    decoded = F.array(
        make_valid_utf8(array_join(transform(ids, lambda id_: get(surfaces, id_)), ""))
    )
    # Most models prepend a space (the dummy prefix) that is not part of the original text.
    adds_dummy_prefix = lit(pieces.processor.normalize("a").startswith(SPACE))

    def strip_dummy_prefix(text: Column) -> Column:
        return when(
            adds_dummy_prefix & text.startswith(" "), substr(text, lit(2))
        ).otherwise(text)

    return transform(decoded, strip_dummy_prefix)[0].alias("text")


def _word_splitter(spark: SparkSession, pieces: PieceTable) -> Splitter:
    """Build an executor-side function that normalises texts and splits them at boundaries no piece can span."""
    is_joinable = np.zeros(2**16, bool)
    for piece in pieces.ids:
        piece_bytes = piece.encode()
        is_joinable[
            [first << 8 | second for first, second in zip(piece_bytes, piece_bytes[1:])]
        ] = True
    processor_bc = spark.sparkContext.broadcast(pieces.processor)
    return lambda texts: _split_texts(texts, processor_bc.value.normalize, is_joinable)


def _split_texts(
    texts: pa.Array, normalize: Callable, is_joinable: np.ndarray
) -> tuple[RaggedArray, pa.Array]:
    """Normalise and split texts into words, returning each text's vocabulary indices and the vocabulary."""
    raw_texts = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    data, offsets = RaggedArray.of_bytes(
        pa.array([normalize(text) if text else b"" for text in raw_texts], pa.binary())
    )
    is_char_start = data & 0xC0 != 0x80
    is_boundary = np.append(is_char_start, True)
    is_boundary[1:-1] &= ~is_joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
    first, second, third = SPACE.encode()
    space_starts = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary[space_starts[np.diff(space_starts, prepend=-4) > 3]] = is_boundary[
        offsets
    ] = True

    boundaries = np.flatnonzero(is_boundary)
    words = (
        RaggedArray(data, boundaries).to_binary().view(pa.string()).dictionary_encode()
    )
    return (
        RaggedArray(words.indices.to_numpy(), np.searchsorted(boundaries, offsets)),
        words.dictionary,
    )


def _count_words(batch: pa.RecordBatch, split: Splitter) -> dict:
    words, vocabulary = split(batch["text"])
    return {"word": vocabulary, "uses": np.bincount(words.values)}


def _min_broadcast_magnitude(dictionary: DataFrame, broadcast_bytes: int) -> int:
    """Return the minimum log2 frequency at or above which all words fit in a `WordTable` of `broadcast_bytes`."""
    sizes = dictionary.groupBy("magnitude").agg(F.sum(16 + 2 * size("ids")))
    for magnitude, size_bytes in sorted(sizes.collect(), reverse=True):
        broadcast_bytes -= size_bytes
        if broadcast_bytes < 0:
            return magnitude + 1
    return 0


def _collect_word_table(frequent_words: DataFrame) -> WordTable:
    """Collect a size-bounded dictionary one serialised partition at a time to limit driver memory overhead."""

    def serialize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            entries = pa.concat_batches(batches)
            ids = RaggedArray.of_lists(entries["ids"])
            arrays = {
                "keys": hash_strings(entries["word"]),
                "ids": ids.values,
                "offsets": ids.offsets,
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    table = WordTable()
    serialized = frequent_words.mapInArrow(
        serialize_partition, "keys binary, ids binary, offsets binary"
    )
    for keys, ids, offsets in serialized.toLocalIterator(prefetchPartitions=True):
        token_ids = RaggedArray(
            np.frombuffer(ids, np.int32), np.frombuffer(offsets, np.int64)
        )
        table = table.extended(np.frombuffer(keys, np.uint64), token_ids)
    return table


def _rare_words_by_text(
    docs: DataFrame, rare_words: DataFrame, frequent_bc: Broadcast, split: Splitter
) -> DataFrame:
    """Return the `rare_words` entries used by each text, keyed by the text's hash (`content`)."""

    def extract_rare_words(batch: pa.RecordBatch) -> dict:
        words, vocabulary = split(batch["text"])
        is_frequent, _ = WordTable(*frequent_bc.value).find(hash_strings(vocabulary))
        words = words.where(~is_frequent[words.values])
        return {
            "content": batch["content"].take(words.owners),
            "word": vocabulary.take(words.values),
        }

    occurrences = map_texts(
        docs.select("text", xxhash64("text").alias("content")),
        extract_rare_words,
        "content long, word string",
    )
    entries = join_dimension(
        occurrences, rare_words.select("word", "ids"), ["word"], "inner"
    )
    return entries.groupBy("content").agg(
        collect_set(struct("word", "ids")).alias("rare")
    )


def _assemble_token_ids(
    texts: pa.Array, rare_entries: pa.Array, frequent_words: WordTable, split: Splitter
) -> pa.Array:
    words, vocabulary = split(texts)
    is_frequent, frequent_ids = frequent_words.find(hash_strings(vocabulary))
    rare_words, rare_ids = rare_entries.flatten().flatten()
    aligned_rare_ids = RaggedArray.of_lists(
        rare_ids.take(pc.index_in(vocabulary.filter(~is_frequent), rare_words))
    )
    ids_per_word = interleave(is_frequent, frequent_ids, aligned_rare_ids).take(
        words.values
    )
    return RaggedArray(
        ids_per_word.values, ids_per_word.offsets[words.offsets]
    ).to_lists()
