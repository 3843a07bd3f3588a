"""Represent the vocabulary of a SentencePiece model as a table of lattice edges.

In a unigram model, any edge may follow any path, and the path with the highest total score is selected.

In a BPE model, scores are merge ranks and cannot be summed. A piece is formed from `left` and `right` if and only if
the best path up to `right` still ends in `left` when that merge is applied. Pieces form a forest in which each piece
is a child of its right part. When labelled in depth-first order, later merges first, the pieces that can end such a
path have a contiguous range of labels. That range is the edge's guard condition, and choosing the longest admissible
edge at each position reproduces the BPE segmentation exactly.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE = "▁"

# Score penalty for an out-of-vocabulary character, relative to the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0


class PieceTable:
    """A SentencePiece model loaded from `path`. Requires byte fallback and pieces whose only spaces are leading."""

    def __init__(self, path: str):
        self.processor = processor = SentencePieceProcessor(model_file=path)
        all_ids = range(processor.get_piece_size())
        special_token_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self.ids = {
            processor.id_to_piece(id_): id_
            for id_ in all_ids
            if not any(check(id_) for check in special_token_checks)
        }
        self.scores = {
            piece: processor.get_score(id_) for piece, id_ in self.ids.items()
        }
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self.byte_ids)) or any(
            SPACE in piece.lstrip(SPACE) for piece in self.ids
        ):
            raise ValueError(
                f"{path} must have byte fallback, and pieces that do not reach across words."
            )
        self.is_unigram = _is_unigram(processor)
        self.longest = max(map(len, self.ids))
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY

    def edges(self) -> pa.Table:
        """Return `piece`, `id`, `score`, `label` and the guard columns for each piece that can occur in a segmentation.

        A piece is admissible if the last piece of the path ending `guard` characters before its end has a label in the
        range [`low`, `high`).
        """
        merges = dict.fromkeys(self.ids) if self.is_unigram else self._last_merges()
        labels, children = self._label_forest(merges)
        rows = []
        for piece, merge in merges.items():
            guard = {"guard": len(piece), "low": -1, "high": len(merges)}
            if merge:
                left, right = merge
                # When scores tie, the leftmost merge is applied first.
                later_merges = [
                    child
                    for child in children[left]
                    if self.scores[child] < self.scores[piece]
                ]
                high = (
                    labels[later_merges[-1]].stop
                    if later_merges
                    else labels[left].start + 1
                )
                guard = {"guard": len(right), "low": labels[left].start, "high": high}
            score = self.scores[piece] if self.is_unigram else float(len(piece))
            rows.append(
                {
                    "piece": piece,
                    "id": self.ids[piece],
                    "score": score,
                    "label": labels[piece].start,
                    **guard,
                }
            )
        return pa.Table.from_pylist(rows)

    def surfaces(self) -> list[bytes]:
        """Return the surface form of each id as bytes. Control ids and the unknown id map to empty bytes."""
        surfaces = [b""] * self.processor.get_piece_size()
        for piece, id_ in self.ids.items():
            surfaces[id_] = piece.replace(SPACE, " ").encode()
        for byte, id_ in enumerate(self.byte_ids):
            surfaces[id_] = bytes([byte])
        return surfaces

    def _last_merges(self) -> dict[str, tuple[str, str] | None]:
        """Map each piece to the pair joined by its final merge, or to None for a single character."""
        merges = {}
        for piece in self.ids:
            parts = list(piece)
            while len(parts) > 2:
                pairs = [
                    (self.scores.get(parts[i] + parts[i + 1]), -i)
                    for i in range(len(parts) - 1)
                ]
                best_pair = max(
                    (pair for pair in pairs if pair[0] is not None), default=None
                )
                if best_pair is None:
                    break
                parts[-best_pair[1] : 2 - best_pair[1]] = [
                    "".join(parts[-best_pair[1] : 2 - best_pair[1]])
                ]
            if len(parts) <= 2 and all(part in self.ids for part in parts):
                merges[piece] = tuple(parts) if len(parts) == 2 else None
        return merges

    def _label_forest(
        self, merges: dict
    ) -> tuple[dict[str, range], dict[str, list[str]]]:
        """Return the preorder label range of each piece's subtree, and each piece's children, later merges first."""
        children, labels = defaultdict(list), {}
        for piece in sorted(merges, key=self.scores.get):
            children[merges[piece] and merges[piece][1]].append(piece)

        def assign_labels(pieces: list[str], next_label: int) -> int:
            for piece in pieces:
                labels[piece] = range(
                    next_label, assign_labels(children[piece], next_label + 1)
                )
                next_label = labels[piece].stop
            return next_label

        assign_labels(children[None], 0)
        return labels, children


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which other model types do not support."""
    try:
        processor.nbest_encode("a", nbest_size=1)
    except RuntimeError:
        return False
    return True
