"""Unoptimized reference implementations of the corpus operators, written directly from their definitions."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import numpy as np

from tests.llm.support import split_words


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def find_periodic_runs(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run, using a brute-force search over all periods."""
    word_ids = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        breaks = np.flatnonzero(
            np.concatenate([[True], word_ids[period:] != word_ids[:-period], [True]])
        )
        lengths = np.diff(breaks) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            periods.setdefault((int(breaks[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def run_report(doc_id: int, text: str | None) -> tuple:
    words = split_words(text)
    runs = find_periodic_runs(words)
    longest = max(
        ((*run, 1000 * run[1] // run[2]) for run in runs),
        key=lambda run: run[1],
        default=[None] * 4,
    )
    return (
        doc_id,
        len(runs),
        *longest,
        digest(*("%d,%d,%d\n" % run for run in runs)),
        digest(collapsed(words, runs)),
    )


def leaf_of(row: dict) -> str:
    values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(leaves: list[str], fan_out: int) -> tuple[str, list[list]]:
    """Build every level of a Merkle tree and return the root and each leaf's inclusion proof."""
    nodes, positions, proofs = leaves, range(len(leaves)), [[] for _ in leaves]
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, position in zip(proofs, positions):
            group, offset = groups[position // fan_out], position % fan_out
            proof.append((group[:offset], group[offset + 1 :]))
        nodes, positions = [digest(*group) for group in groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def build_expected_manifest(rows: list[dict], fan_out: int = 16) -> dict[int, tuple]:
    """Map each document ID to (doc_id, leaf, subroot, root, proof)."""
    rows = sorted(
        rows,
        key=lambda row: (
            row["source"] is not None,
            (row["source"] or "").encode(),
            row["doc_id"],
        ),
    )
    source_groups = [
        list(source_rows) for _, source_rows in groupby(rows, lambda row: row["source"])
    ]
    trees = [
        build_merkle_tree(list(map(leaf_of, source_rows)), fan_out)
        for source_rows in source_groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fan_out)
    return {
        row["doc_id"]: (
            row["doc_id"],
            leaf_of(row),
            subroot,
            root,
            proof + subroot_proof,
        )
        for source_rows, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    }


def build_expected_audit(
    recorded_rows: list[dict], current_rows: list[dict]
) -> dict[int, tuple]:
    manifest = build_expected_manifest(recorded_rows)
    audit = {}
    for row in current_rows:
        *manifest_fields, root, proof = manifest[row["doc_id"]]
        computed_hash = leaf_of(row)
        for left, right in proof:
            computed_hash = digest(*left, computed_hash, *right)
        proof_digest = digest(
            *(sibling for left, right in proof for sibling in left + right)
        )
        audit[row["doc_id"]] = (
            *manifest_fields,
            root,
            proof_digest,
            computed_hash,
            computed_hash == root,
        )
    return audit
