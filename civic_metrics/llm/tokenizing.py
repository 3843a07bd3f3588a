"""Executor-side encoding of text to token ids using a `tokenizers` file."""

from __future__ import annotations

import os
import string
from itertools import chain
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from civic_metrics.llm.arrays import RaggedArray, hash_strings, split_words, text_slices
from civic_metrics.llm.word_table import WordTable, interleave

# Maximum number of token ids in each worker's word cache (about 40 MB).
CACHED_IDS = 2**23

# Bytes of text per batched cache lookup.
SLICE_BYTES = 2**20

# Bytes of text per tokenizer call. The encodings it returns are many times larger than the ids alone.
CALL_BYTES = 2**13

# A rare single-character word used as a separator, and the number of words batched into each tokenizer input.
DIVIDER, WORDS_PER_TEXT = " \x7f ", 32

SPACING_PROBE = " One  word,\ttwo 's\n\n3 4 \r\v\fit's, end. "

LETTER, STOP, SPACE = 1, 2, 3
BYTE_KINDS = np.zeros(256, np.uint8)
BYTE_KINDS[list(string.ascii_letters.encode())] = LETTER
BYTE_KINDS[list(b".,")] = STOP
BYTE_KINDS[list(string.whitespace.encode())] = SPACE


class BroadcastTokenizer:
    """A tokenizer that is loaded once on the driver and broadcast to the workers.

    If the tokenizer ignores whitespace and splits trailing periods and commas from words, texts can be encoded word by
    word, so each worker caches a word's ids on first use. The cache does not affect results and is safe to lose.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([" ".join([*added_tokens, SPACING_PROBE])])
        words, vocabulary = _split_words_and_punctuation(probe)
        full_text_ids = _encode(tokenizer, probe)
        wordwise_ids = _encode(tokenizer, vocabulary).take(words.values)
        self._is_wordwise = np.array_equal(full_text_ids.values, wordwise_ids.values)
        self._worker = spark.sparkContext.broadcast(
            SimpleNamespace(tokenizer=tokenizer, cache=())
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each full text, without adding special tokens. Null text yields an empty row."""
        # Each task has one core, and every tokenizer thread would hold its own memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if not self._is_wordwise:
            return _encode(self._worker.value.tokenizer, texts)
        chunks = [
            self._encode_wordwise(texts[text_slice])
            for text_slice in text_slices(texts, SLICE_BYTES)
        ]
        values, lengths = (
            np.concatenate(arrays)
            for arrays in zip(*((ids.values, ids.lengths) for ids in chunks))
        )
        return RaggedArray.of_lengths(values, lengths)

    def _encode_wordwise(self, texts: pa.Array) -> RaggedArray:
        worker_state = self._worker.value
        words, vocabulary = _split_words_and_punctuation(texts)
        cache = WordTable(*worker_state.cache)
        keys = hash_strings(vocabulary)
        is_cached, cached_ids = cache.find(keys)
        new_ids = _encode_words(worker_state.tokenizer, vocabulary.filter(~is_cached))
        if len(cache.ids) + len(new_ids.values) <= CACHED_IDS:
            worker_state.cache = tuple(cache.extended(keys[~is_cached], new_ids))
        ids_per_word = interleave(is_cached, cached_ids, new_ids).take(words.values)
        return RaggedArray(ids_per_word.values, ids_per_word.offsets[words.offsets])


def _split_words_and_punctuation(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split like `split_words`, but treat a period or comma between a letter and whitespace as a separate word."""
    data, offsets = RaggedArray.of_bytes(texts)
    kinds = BYTE_KINDS[data]
    punct_indices = (
        np.flatnonzero(
            (kinds[:-2] == LETTER) & (kinds[1:-1] == STOP) & (kinds[2:] == SPACE)
        )
        + 1
    )
    spaced = RaggedArray(
        np.insert(data, punct_indices, ord(" ")),
        offsets + np.searchsorted(punct_indices, offsets),
    )
    return split_words(spaced.to_binary().view(pa.string()))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> RaggedArray:
    """Encode words in joined batches and split on the separator's id, which is far cheaper than one input per word."""
    separator_ids = tokenizer.encode(DIVIDER, add_special_tokens=False).ids
    delimited = RaggedArray.of_bytes(pc.binary_join_element_wise(words, DIVIDER, ""))
    batches = RaggedArray(
        delimited.values,
        np.append(delimited.offsets[:-1:WORDS_PER_TEXT], len(delimited.values)),
    )
    ids = _encode(tokenizer, batches.to_binary()).values
    separator_indices = np.flatnonzero(np.isin(ids, separator_ids))
    if len(separator_ids) != 1 or len(separator_indices) != len(words):
        return _encode(tokenizer, words)
    return RaggedArray.of_lengths(
        np.delete(ids, separator_indices), np.diff(separator_indices, prepend=-1) - 1
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> RaggedArray:
    values, lengths = [], []
    for text_slice in text_slices(texts, CALL_BYTES):
        strings = [
            (text or b"").decode(errors="replace")
            for text in texts[text_slice].cast(pa.binary()).to_numpy(False)
        ]
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        values.append(np.fromiter(chain.from_iterable(ids), np.int32))
        lengths += map(len, ids)
    return RaggedArray.of_lengths(np.concatenate(values), lengths)
