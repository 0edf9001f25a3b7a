"""Batch Viterbi segmentation of words into vocabulary pieces, reusing work across common prefixes.

For a unigram vocabulary, the best path maximizes the sum of piece scores. For a byte-pair encoding (BPE)
vocabulary, scores only rank the merges, and a piece may follow another only if running BPE on their concatenation
returns exactly those two pieces. Exactly one path satisfies this at every step, and it matches the result of
running BPE on the whole word.
"""

from array import array
from collections.abc import Iterable, Sequence
from itertools import pairwise

# SentencePiece scores an unknown character this far below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
MAX_CACHE_SIZE = 300_000


class ViterbiSegmenter:
    def __init__(
        self,
        pieces: dict[str, tuple[int, float]],
        is_bpe: bool,
        byte_ids: Sequence[int],
        unknown_id: int,
    ):
        """``pieces`` maps each normal piece to its id and score. Empty ``byte_ids`` disables byte fallback."""
        self.pieces = pieces
        self.by_merges = is_bpe
        self.byte_ids = byte_ids
        self.unknown_id = unknown_id
        self.unknown_score = (
            min((score for _, score in pieces.values()), default=0.0) - UNKNOWN_PENALTY
        )
        self.beginnings = {
            piece[:end] for piece in pieces for end in range(len(piece))
        } | {""}
        self.moves = {}
        self.candidates = {}
        self.num_remembered = 0

    def _make_room(self) -> None:
        self.num_remembered += 1
        if self.num_remembered > MAX_CACHE_SIZE:
            self.moves.clear()
            self.candidates.clear()
            self.num_remembered = 0

    def _candidate(self, text: str) -> tuple:
        """Return the cached ``(text, score, reversed ids, predecessor cache)`` for a piece or unknown character."""
        if text not in self.candidates:
            piece_id, score = self.pieces.get(
                text, (self.unknown_id, self.unknown_score)
            )
            use_byte_fallback = self.byte_ids and text not in self.pieces
            ids = (
                [self.byte_ids[byte] for byte in reversed(text.encode())]
                if use_byte_fallback
                else [piece_id]
            )
            self.candidates[text] = text, score, ids, {}
        return self.candidates[text]

    def _move(self, context: str) -> tuple[str, list[tuple]]:
        """Compute and cache the state transition for ``context``.

        Returns its longest suffix that is a proper prefix of a piece, and the candidates it ends with, longest first.
        """
        self._make_room()
        suffixes = [context[start:] for start in range(len(context) + 1)]
        matches = [
            self._candidate(suffix)
            for suffix in suffixes
            if suffix in self.pieces or len(suffix) == 1
        ]
        self.moves[context] = transition = (
            next(suffix for suffix in suffixes if suffix in self.beginnings),
            matches,
        )
        return transition

    def _may_follow(self, prev_piece: str, piece: str) -> bool:
        self._make_room()
        parts = list(prev_piece + piece)
        pieces = self.pieces
        while merges := [
            (-pieces[a + b][1], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in pieces
        ]:
            index = min(merges)[1]
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([prev_piece, piece] if prev_piece else [piece])

    def segment(self, sorted_words: Iterable[str]) -> tuple[array, array]:
        """Return the concatenated piece ids of all words and each word's offset into them.

        Iterating over sorted words is a depth-first traversal of their trie. For each node from the root to the
        current word, ``path`` holds the best forward score, the text and reversed ids of the piece that produced
        it, and the trailing characters that may still be the prefix of a longer piece.
        """
        transitions, is_bpe = self.moves, self.by_merges
        ids, offsets = array("i"), array("i", [0])
        path, prev_word = [(0.0, "", (), "")], ""
        for word in sorted_words:
            prefix_length = 0
            for prev_char, char in zip(prev_word, word):
                if prev_char != char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]
            for char in word[prefix_length:]:
                context, best = path[-1][3] + char, None
                context, candidates = transitions.get(context) or self._move(context)
                for piece, score, piece_ids, predecessor_cache in candidates:
                    prev_score, prev_piece, _, _ = path[-len(piece)]
                    if is_bpe:
                        if (can_follow := predecessor_cache.get(prev_piece)) is None:
                            can_follow = predecessor_cache[prev_piece] = (
                                self._may_follow(prev_piece, piece)
                            )
                        if can_follow:
                            best = prev_score + score, piece, piece_ids, context
                            break
                    elif best is None or prev_score + score > best[0]:
                        best = prev_score + score, piece, piece_ids, context
                path.append(best)
            ids.extend(self._trace_back(path))
            offsets.append(len(ids))
            prev_word = word
        return ids, offsets

    def _trace_back(self, path: list[tuple]) -> list[int]:
        """Return the ids along the best path to the last node, collapsing consecutive unknown ids into one."""
        reversed_ids, end = [], len(path) - 1
        while end:
            _, piece, piece_ids, _ = path[end]
            if self.byte_ids or not (
                reversed_ids and reversed_ids[-1] == piece_ids[0] == self.unknown_id
            ):
                reversed_ids += piece_ids
            end -= len(piece)
        return reversed_ids[::-1]
