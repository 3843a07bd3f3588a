import random
from functools import cache
from pathlib import Path

import pytest

from civic_metrics.llm.piece_lattice import BLOCK_CHARACTERS, LONG_WORD
from civic_metrics.llm.piece_table import PieceTable
from civic_metrics.llm.queries import PIECE_MODEL, sentence_piece_ids
from civic_metrics.llm.sentence_pieces import decode_ids, encode_documents
from civic_metrics.llm.tables import tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_sample_texts,
    with_extra_columns,
)

# Appending this protobuf field to a model file overrides the model type with "unigram".
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def pieces():
    return PieceTable(tokenizer_file(PIECE_MODEL))


def concatenate_random_pieces(pieces: PieceTable) -> list[str]:
    """Concatenate random pieces into texts with many possible segmentations."""
    rng = random.Random(0)
    parts = [piece.replace("▁", " ") for piece in pieces.ids] + [
        "\n",
        "\t",
        " ",
        "𓀀",
        "ꙮ",
        "=",
        "-",
        ".",
    ] * 300
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(500)]
    return texts + [
        f"{character * count}x" for character in " a=-.*" for count in range(70)
    ]


def collect_token_ids(docs) -> dict:
    return {
        doc_id: row.ids
        for doc_id, row in collect_by_id(docs.select("doc_id", "ids")).items()
    }


def test_sample_matches_sentencepiece_and_round_trips(spark, sample_dir, pieces):
    rows = collect_by_id(sentence_piece_ids(spark, sample_dir))
    for doc_id, text in read_sample_texts(sample_dir).items():
        ids = pieces.processor.encode(text)
        assert rows[doc_id] == (doc_id, len(ids), True, ids)


@pytest.mark.parametrize("broadcast_bytes", [0, 20_000])
def test_edge_case_rows_match_sentencepiece_across_broadcast_limits(
    spark, pieces, broadcast_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        *concatenate_random_pieces(pieces),
        "<s> <0x41> <unk> a▁b",
        prose(1, 200_000),
    ]
    docs = documents(spark, texts)
    docs = with_extra_columns(
        docs.union(docs.where("doc_id < 8")), "ids", "rare", "content", "doc"
    )
    encoded = (
        encode_documents(docs, pieces, broadcast_bytes)
        .select("doc_id", "ids", "rare")
        .collect()
    )
    assert len(encoded) == len(texts) + 8
    for doc_id, ids, extra_value in encoded:
        assert (ids, extra_value) == (
            None if texts[doc_id] is None else pieces.processor.encode(texts[doc_id]),
            "rare",
        )


def test_unigram_model_selects_highest_scoring_segmentation(spark, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(
        Path(tokenizer_file(PIECE_MODEL)).read_bytes() + UNIGRAM_MODEL_OVERRIDE
    )
    pieces = PieceTable(str(path))
    texts = [*prose(0, 400).split(), "unbelievable", "unbelievable" * 23]

    @cache
    def compute_best_score(suffix: str) -> float:
        prefixes = [
            suffix[:size]
            for size in range(1, len(suffix) + 1)
            if suffix[:size] in pieces.scores
        ]
        return max(
            (
                pieces.scores[prefix] + compute_best_score(suffix[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    assert pieces.is_unigram
    for doc_id, ids in collect_token_ids(
        encode_documents(documents(spark, texts), pieces)
    ).items():
        assert pieces.processor.decode(ids) == texts[doc_id]
        assert sum(map(pieces.processor.get_score, ids)) == compute_best_score(
            "▁" + texts[doc_id]
        )


def test_very_long_words_match_sentencepiece_and_round_trip(spark, pieces):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 1_000_000,
        " " * 50_000,
        "-" * 3000,
        "ни" * 30_000,
        prose(1, 3000).replace(" ", ""),
    ]
    texts += [
        "".join(rng.choices(alphabet, k=5000))
        for alphabet in ("acgt", "-=", "a\N{LATIN SMALL LETTER HV}")
    ]
    texts += ["=" * (LONG_WORD + offset) for offset in range(-2, BLOCK_CHARACTERS + 2)]
    encoded = encode_documents(documents(spark, texts), pieces).select(
        "doc_id", decode_ids("ids", pieces), "ids"
    )
    expected = [
        (doc_id, text, None if text is None else pieces.processor.encode(text))
        for doc_id, text in enumerate(texts)
    ]
    assert [
        row[0]
        for row, expected_row in zip(sorted(encoded.collect()), expected, strict=True)
        if row != expected_row
    ] == []


def test_decode_handles_special_invalid_and_missing_ids(spark, pieces):
    hello_ids = pieces.processor.encode("hello world")
    rows = [
        ([1, *hello_ids, 2],),
        ([None, -1, 0, 10**6, *hello_ids],),
        ([pieces.byte_ids[0xFF]],),
        ([],),
        (None,),
    ]
    decoded = (
        spark.createDataFrame(rows, "ids array<int>")
        .select(decode_ids("ids", pieces))
        .collect()
    )
    assert [text for text, in decoded] == [
        "hello world",
        "hello world",
        "\ufffd",
        "",
        None,
    ]


def test_empty_table(spark, pieces):
    assert encode_documents(documents(spark, []), pieces).collect() == []
