import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from civic_metrics.llm.packing import PackingLayout, pack_documents, plan_sequences
from civic_metrics.llm.queries import PACKING_TOKENIZER, packed_pieces
from civic_metrics.llm.tables import tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_texts,
    with_extra_columns,
)

SMALL_LAYOUT = PackingLayout(tiers=(4, 8, 16), step_tokens=64)


def group_and_assert_contiguous(chunks, key: str, offset_col: str) -> dict:
    """Group chunks by `key`, asserting that each group is contiguous from 0 when sorted by `offset_col`."""
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        group = groups[chunk[key]]
        assert chunk[offset_col] == (
            group[-1][offset_col] + group[-1].length if group else 0
        )
        group.append(chunk)
    return groups


def expected_ids(texts: dict, tokenizer_name: str = PACKING_TOKENIZER) -> dict:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    return {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }


def test_long_windows_are_filled_from_shorter_tiers():
    plan = plan_sequences([27, 5, 6, 3, 3], SMALL_LAYOUT)
    assert [
        [(chunk.document, chunk.length) for chunk in sequence] for sequence in plan
    ] == [
        [(0, 16)],
        [(0, 11), (1, 5)],
        [(2, 6), (3, 2)],
        [(4, 3), (3, 1)],
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=40))
def test_packs_each_token_once_and_fills_all_but_last_sequence(lengths):
    plan = plan_sequences(lengths, SMALL_LAYOUT)
    packed = [
        (chunk.document, chunk.start + i)
        for chunks in plan
        for chunk in chunks
        for i in range(chunk.length)
    ]
    assert sorted(packed) == [
        (doc_index, i)
        for doc_index, length in enumerate(lengths)
        for i in range(length)
    ]
    assert all(
        sum(chunk.length for chunk in sequence) in SMALL_LAYOUT.tiers
        for sequence in plan[:-1]
    )


def test_sample_is_fully_packed_with_minimal_padding(spark, sample_dir):
    chunks = packed_pieces(spark, sample_dir).collect()
    token_ids = expected_ids(read_sample_texts(sample_dir))
    totals = {
        doc_id: group[-1].start + group[-1].length
        for doc_id, group in group_and_assert_contiguous(
            chunks, "doc_id", "start"
        ).items()
    }
    assert totals == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    for chunk in chunks:
        assert chunk.doc_tokens == len(token_ids[chunk.doc_id])
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
    sizes = [
        sequence[-1].offset + sequence[-1].length
        for sequence in group_and_assert_contiguous(
            chunks, "sequence_id", "offset"
        ).values()
    ]
    assert (
        max(sizes) == 4096
        and sum(size not in PackingLayout().tiers for size in sizes) <= 1
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_preserves_edge_case_token_ids_regardless_of_partitioning(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "it's e \u0301 ΟΔΟΣ İ<|endoftext|>x",
        prose(1, 20_000),
        "x" * 30_000,
    ]
    texts += ["stop. comma, both., 'll.\n", "ends.", " and \x7f divider\x7f"]
    texts += [prose(seed, seed % 9 + 1, "bb") for seed in range(300)]
    docs = with_extra_columns(documents(spark, texts), "shard", "ids", "start")
    packing_args = (tokenizer_file(name), 2, SMALL_LAYOUT, 20_000)
    chunks = pack_documents(docs, *packing_args).collect()
    by_document = group_and_assert_contiguous(chunks, "doc_id", "start")
    by_sequence = group_and_assert_contiguous(chunks, "sequence_id", "offset")
    reassembled = {
        doc_id: b"".join(chunk.ids for chunk in group)
        for doc_id, group in by_document.items()
    }
    assert reassembled == {
        doc_id: ids.tobytes()
        for doc_id, ids in expected_ids(dict(enumerate(texts)), name).items()
    }
    assert all(
        sequence[-1].offset + sequence[-1].length <= sequence[0].window
        for sequence in by_sequence.values()
    )
    assert sorted(
        pack_documents(docs.union(docs).repartition(3), *packing_args).collect()
    ) == sorted(chunks)


def test_steps_group_sequences_by_tier_and_similar_cost(spark):
    docs = documents(spark, [prose(seed, seed % 7 + 1) for seed in range(400)])
    chunks = pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), 2, SMALL_LAYOUT
    ).collect()
    steps = defaultdict(list)
    for sequence in group_and_assert_contiguous(
        chunks, "sequence_id", "offset"
    ).values():
        steps[sequence[0].step_id].append(
            (sequence[0].window, sum(chunk.length**2 for chunk in sequence))
        )
    assert all(len({window for window, _ in step}) == 1 for step in steps.values())
    assert sum(
        len(step) * step[0][0] != SMALL_LAYOUT.step_tokens for step in steps.values()
    ) <= len(SMALL_LAYOUT.tiers)
    assert all(
        max(steps[step_id]) <= min(steps[step_id + 1])
        for step_id in range(len(steps) - 1)
    )


def test_at_most_one_partial_step_per_tier_across_shards(spark):
    docs = documents(spark, [prose(seed, seed % 7 + 1) for seed in range(600)])
    chunks = pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), 2, SMALL_LAYOUT, shard_bytes=3000
    ).collect()
    steps = defaultdict(list)
    for sequence in group_and_assert_contiguous(
        chunks, "sequence_id", "offset"
    ).values():
        (step_id,) = {chunk.step_id for chunk in sequence}
        steps[step_id].append(sequence[0].window)
    assert all(
        len(set(windows)) == 1 and sum(windows) <= SMALL_LAYOUT.step_tokens
        for windows in steps.values()
    )
    partial_step_tiers = [
        windows[0]
        for windows in steps.values()
        if sum(windows) < SMALL_LAYOUT.step_tokens
    ]
    assert len(partial_step_tiers) == len(set(partial_step_tiers))


def test_empty_table(spark):
    assert (
        pack_documents(
            documents(spark, []), tokenizer_file(PACKING_TOKENIZER), 2
        ).collect()
        == []
    )
