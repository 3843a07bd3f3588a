"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of its n-grams. The filters share their hash functions and are stored slot by slot,
one bit per language, so three lookups and two ANDs give the set of all languages that contain an n-gram. A text goes
to the language that contains most of its n-grams, after discounting what that language's filter hits by chance.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr

from civic_metrics.llm.arrays import (
    RaggedArray,
    code_points,
    dense_ids,
    map_characters,
    splitmix64,
    split_words,
    struct_array,
)
from civic_metrics.llm.frames import map_texts, steps, text_udf

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4)
MAX_LANGUAGES = 512
SLICE_BYTES = 2**21

# An n-gram's slots are its hash modulo each of these primes, modulo the size of the filter.
PROBE_PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)


@dataclass(frozen=True)
class LanguageFilter:
    """`masks` has one row per slot and one bit per language; `false_positive_rates` follow from the bits set."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray


def learn_languages(
    docs: DataFrame,
    slots: int = 2**21,
    min_frequency: float = 2e-6,
    min_share: float = 0.1,
) -> LanguageFilter:
    """Build the filters from the whole `text` of every row with a `lang`; other columns are not read.

    A language holds the n-grams that make at least `min_frequency` of its own, which bounds how full its filter gets,
    and that are at least `min_share` as frequent there as in any other language, which keeps quoted foreign passages
    and wrong labels out. Only the filters, `slots` bits a language, leave the executors. Repeated rows count again.
    """
    labelled = docs.select("lang", "text").dropna()
    with steps(docs.sparkSession, "languages") as save:
        counts = map_texts(
            labelled, _count_ngrams, "lang string, gram long, uses long", SLICE_BYTES
        )
        counts = save(counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses")))
        totals = save(counts.groupBy("lang").agg(F.sum("uses").alias("total")))
        languages = tuple(sorted(row.lang for row in totals.take(MAX_LANGUAGES + 1)))
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"The column lang has more than {MAX_LANGUAGES} values; it should hold language codes."
            )

        frequency = col("uses") / col("total")
        is_typical = frequency >= min_share * F.max(frequency).over(
            Window.partitionBy("gram")
        )
        frequent = counts.join(broadcast(totals), "lang").where(
            frequency >= min_frequency
        )
        held = frequent.withColumn("typical", is_typical).where("typical")
        filled = held.select(
            "lang", explode(array(*_probe_slots(col("gram"), slots))).alias("slot")
        )
        words = filled.groupBy("lang", expr("slot DIV 64").alias("word"))
        words = words.agg(
            expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")
        ).toArrow()
    return _transpose_bitmaps(languages, words, slots)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add `lang_pred` and `score` to every row, from its whole `text` alone; they replace columns of those names.

    The score is the share of the text's n-grams that the language really contains, from 0 to 1. Ties go to the first
    language by name. A null text, one without a letter, and any text if nothing was learned, is `und` with score 0.
    """
    masks = docs.sparkSession.sparkContext.broadcast(model.masks)
    languages = model.languages
    rates = model.false_positive_rates
    predict = text_udf(
        lambda texts: _predict(texts, LanguageFilter(languages, masks.value, rates)),
        "lang_pred string, score double",
        SLICE_BYTES,
    )
    prediction = predict("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _probe_slots(grams, slots: int) -> list:
    """The slots of n-gram hashes, given as a column or as an array."""
    return [grams % prime % slots for prime in PROBE_PRIMES]


def _fold_case(character: str) -> int:
    """The lower-case code point of a letter or mark. Anything else is 0 and separates words."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _hash_ngrams(words: RaggedArray) -> RaggedArray:
    """Per word, the hashes of its n-grams. A separator may stand at either end of an n-gram, but not inside."""
    letters = map_characters(words.values, _fold_case).astype(np.uint64)
    padded = np.pad(np.insert(letters, words.offsets[:-1], 0), (0, max(NGRAM_SIZES)))
    count = len(padded) - max(NGRAM_SIZES)
    hashes = padded[:count]
    is_unbroken = np.ones(count, bool)
    has_letter = (padded[:count] | padded[1 : count + 1]) != 0
    grams, valid = [], []
    for size in range(2, max(NGRAM_SIZES) + 1):
        last = padded[size - 1 : size - 1 + count]
        hashes = splitmix64(hashes + np.uint64(size)) + last
        if size in NGRAM_SIZES:
            grams.append(hashes.view(np.int64) & np.iinfo(np.int64).max)
            valid.append(has_letter & is_unbroken)
        is_unbroken = is_unbroken & (last != 0)
    every = RaggedArray.of_lengths(
        np.column_stack(grams).ravel(), (words.lengths + 1) * len(NGRAM_SIZES)
    )
    return every.where(np.column_stack(valid).ravel())


def _count_ngrams(batch: pa.RecordBatch) -> dict:
    """Count n-grams by language, cutting up each distinct word only once."""
    labels = batch["lang"].dictionary_encode()
    grams, uses = [], []
    for label in range(len(labels.dictionary)):
        words, vocabulary = split_words(
            batch["text"].filter(labels.indices.to_numpy() == label)
        )
        own = _hash_ngrams(code_points(vocabulary))
        grams.append(pa.array(own.values).unique())
        uses.append(
            np.bincount(
                dense_ids(own.values), np.repeat(np.bincount(words.values), own.lengths)
            )
        )
    return {
        "lang": labels.dictionary.take(
            np.repeat(np.arange(len(grams)), [len(own) for own in grams])
        ),
        "gram": pa.concat_arrays(grams),
        "uses": np.concatenate(uses).astype(np.int64),
    }


def _transpose_bitmaps(
    languages: tuple[str, ...], words: pa.Table, slots: int
) -> LanguageFilter:
    """Transpose one bitmap per language, given as 64-bit words, into one language mask per slot."""
    masks = np.zeros((slots, len(languages) // 8 + 1), np.uint8)
    rates = []
    for number, language in enumerate(languages):
        own = words.filter(pc.equal(words["lang"], language))
        bitmap = np.zeros(slots // 64 + 1, "<i8")
        bitmap[own["word"].to_numpy()] = own["bits"].to_numpy()
        bits = np.unpackbits(bitmap.view(np.uint8), count=slots, bitorder="little")
        masks[:, number // 8] |= bits << (number % 8)
        rates.append(bits.mean() ** len(PROBE_PRIMES))
    return LanguageFilter(languages, masks, np.array(rates))


def _predict(texts: pa.Array, model: LanguageFilter) -> pa.Array:
    words, vocabulary = split_words(texts)
    characters = code_points(vocabulary)
    grams = _hash_ngrams(characters)
    masks = np.bitwise_and.reduce(
        [model.masks[slots] for slots in _probe_slots(grams.values, len(model.masks))]
    )

    def per_text(per_word: np.ndarray) -> np.ndarray:
        return words.sums(per_word[words.values])

    has_letter = (
        per_text(characters.sums(map_characters(characters.values, str.isalpha))) > 0
    )
    total = np.maximum(per_text(grams.lengths), 1)
    best = np.full(len(texts), len(model.languages))
    best_share = np.full(len(texts), -np.inf)
    for number, rate in enumerate(model.false_positive_rates):
        hits = per_text(grams.sums(masks[:, number // 8] >> (number % 8) & 1))
        share = (hits / total - rate) / max(1 - rate, np.finfo(float).eps)
        wins = has_letter & (share > best_share)
        best[wins], best_share[wins] = number, share[wins]
    return struct_array(
        lang_pred=pa.array([*model.languages, UNDETERMINED]).take(best),
        score=best_share.clip(0, 1),
    )
