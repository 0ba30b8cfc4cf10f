"""Count the byte-pair encoding (BPE) tokens of every prefix of a text using dynamic programming.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible, that is, the encoding
of its own text (Berglund and van der Merwe, 2023). So of all pieces that end a prefix, exactly one is compatible with
the last token of the prefix before it, and

    count[end] = count[end - length(last[end])] + cost(last[end]).

If no piece contains a given pair of adjacent characters, the text on either side is tokenized independently. The
segments between such boundaries are processed as a vectorized batch, advancing all of them one position at a time.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd

# SentencePiece's whitespace marker, which it also prepends to every non-empty text.
SPACE = "▁"

NO_MERGE_RANK = np.iinfo(np.int32).max

# Below this many active segments, a plain loop is faster than vectorized operations.
FEW_STRETCHES = 200
PAIR_CACHE_SIZE = 1 << 16


class _PairMap:
    """A map from integer pairs to integers, with vectorized lookup."""

    def __init__(self, entries: Mapping[tuple[int, int], int], default: int):
        self._keys = pd.Index(
            [(first << 32) + second for first, second in entries], dtype=np.int64
        )
        self._values = np.array([*entries.values(), default], np.int32)

    def get(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._values[
            self._keys.get_indexer((first.astype(np.int64) << 32) + second)
        ]


class PrefixTokenCounter:
    """Count BPE tokens per prefix, merging adjacent tokens by the ``ranks`` of the pieces they form.

    Ties are broken leftmost first. An out-of-vocabulary character never merges and costs one token per UTF-8 byte.
    """

    def __init__(self, ranks: Mapping[str, int]):
        self._ranks = dict(ranks)
        merge_steps = {
            piece: steps
            for piece in ranks
            if len((steps := list(self._merges(piece)))[-1][1]) == 1
        }

        # Piece id 0 is reserved for unknown characters.
        self._pieces = ["", *merge_steps]
        piece_ids = {piece: index for index, piece in enumerate(self._pieces)}
        self._length = np.array(
            [max(len(piece), 1) for piece in self._pieces], np.int32
        )
        longest_suffix_ids = (
            next(piece_ids[p[i:]] for i in range(1, len(p) + 1) if p[i:] in piece_ids)
            for p in merge_steps
        )
        self._shorter = np.array([0, *longest_suffix_ids], np.int32)

        # For each piece and each step of its encoding: the next merge's rank, and the first and last token ids.
        self._steps = np.full(
            (3, len(piece_ids), self._length.max()), NO_MERGE_RANK, np.int32
        )
        for piece, steps in merge_steps.items():
            encoded_steps = [
                (rank, piece_ids[tokens[0]], piece_ids[tokens[-1]])
                for rank, tokens in steps
            ]
            self._steps[:, piece_ids[piece], : len(steps)] = np.transpose(encoded_steps)
        splits = (
            (piece[:i], piece[i:]) for piece in ranks for i in range(1, len(piece))
        )
        pair_ranks = {
            (piece_ids[a], piece_ids[b]): ranks[a + b]
            for a, b in splits
            if a in piece_ids and b in piece_ids
        }
        self._joined = _PairMap(pair_ranks, NO_MERGE_RANK)

        # Build a trie of the reversed pieces. Every character bigram within a piece is also a node.
        nodes = dict(piece_ids)
        for piece in merge_steps:
            for i in range(len(piece)):
                nodes.setdefault(piece[i:], len(nodes))
                nodes.setdefault(piece[i : i + 2], len(nodes))
        self._trie = _PairMap(
            {
                (nodes[suffix[1:]], piece_ids[suffix[0]]): node
                for suffix, node in nodes.items()
                if suffix
            },
            0,
        )
        self._characters = _PairMap(
            {
                (0, ord(piece)): piece_ids[piece]
                for piece in merge_steps
                if len(piece) == 1
            },
            0,
        )

    def counts(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated prefix token counts of all texts, and each text's offset into them.

        Entry k of a text is the token count of its first k characters.
        """
        normalized = "".join(SPACE + text for text in texts).replace(" ", SPACE)
        code_points = np.frombuffer(normalized.encode("utf-32-le"), "<i4")
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        last, is_boundary = self._longest_pieces(code_points, offsets[:-1])

        # Count within each segment, then add the running total of the preceding segments.
        counts = np.ones(len(code_points), np.int32)
        is_unknown = last == 0
        counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[is_unknown], "right"
        )
        starts = np.flatnonzero(is_boundary)
        self._solve(last, counts, starts[:-1], starts[1:])
        totals = counts[starts[1:] - 1]
        counts += np.repeat(np.cumsum(totals, dtype=np.int32) - totals, np.diff(starts))
        counts -= np.repeat(counts[offsets[:-1]] - 1, np.diff(offsets))
        counts[offsets[:-1]] = 0
        return counts, offsets

    def _merges(self, text: str) -> Iterator[tuple[int, list[str]]]:
        """Yield the next merge's rank and the current tokens at each step of encoding a short text."""
        tokens = list(text)
        while True:
            ranks = [
                self._ranks.get(left + right, NO_MERGE_RANK)
                for left, right in pairwise(tokens)
            ]
            yield (best_rank := min(ranks, default=NO_MERGE_RANK)), tokens
            if best_rank == NO_MERGE_RANK:
                return
            i = ranks.index(best_rank)
            tokens = [*tokens[:i], tokens[i] + tokens[i + 1], *tokens[i + 2 :]]

    def _longest_pieces(
        self, code_points: np.ndarray, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest piece ending at each position, and a mask of segment starts plus the end of the input."""
        char_ids = self._characters.get(np.zeros_like(code_points), code_points)
        is_boundary = np.append(
            self._trie.get(char_ids, np.roll(char_ids, 1)) == 0, True
        )
        is_boundary[text_starts] = is_boundary[:-1][char_ids == 0] = True
        longest = char_ids.copy()
        ends = np.arange(len(code_points), dtype=np.int32)
        nodes = char_ids
        for depth in range(1, self._length.max()):
            active = (nodes > 0) & ~is_boundary[ends - (depth - 1)]
            ends = ends[active]
            nodes = self._trie.get(nodes[active], char_ids[ends - depth])
            is_piece = (nodes > 0) & (nodes < len(self._pieces))
            longest[ends[is_piece]] = nodes[is_piece]
        return longest, is_boundary

    def _solve(
        self,
        last: np.ndarray,
        counts: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> None:
        """Replace each prefix's longest piece in ``last`` with its actual last token, and update ``counts`` in place."""
        offset = 1
        while (active := starts + offset < stops).sum() >= FEW_STRETCHES:
            starts, stops = starts[active], stops[active]
            pending = ends = starts + offset
            while len(pending := pending[self._length[last[pending]] <= offset]):
                pieces = last[pending]
                pending = pending[
                    ~self._stay_apart(last[pending - self._length[pieces]], pieces)
                ]
                last[pending] = self._shorter[last[pending]]
            lengths = self._length[last[ends]]
            counts[ends] += np.where(lengths <= offset, counts[ends - lengths], 0)
            offset += 1

        @lru_cache(PAIR_CACHE_SIZE)
        def is_compatible(left: int, right: int) -> bool:
            *_, (_, tokens) = self._merges(self._pieces[left] + self._pieces[right])
            return tokens[0] == self._pieces[left]

        piece_lengths, longest_suffix_ids, last, counts = map(
            memoryview, (self._length, self._shorter, last, counts)
        )
        for start, stop in zip(starts[active].tolist(), stops[active].tolist()):
            for end in range(start + offset, stop):
                while (
                    prev_end := end - piece_lengths[last[end]]
                ) >= start and not is_compatible(last[prev_end], last[end]):
                    last[end] = longest_suffix_ids[last[end]]
                if prev_end >= start:
                    counts[end] += counts[prev_end]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces is compatible: encoding their text never merges across their boundary."""
        codes, pairs = pd.factorize((left.astype(np.int64) << 32) + right)
        ranks, first_tokens, last_tokens = self._steps.reshape(3, -1)
        left = (pairs >> 32) * self._steps.shape[2]
        right = (pairs & 0xFFFFFFFF) * self._steps.shape[2]
        compatible = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        while len(pending):
            cross_rank = self._joined.get(last_tokens[left], first_tokens[right])
            left_rank = ranks[left]
            right_rank = ranks[right]
            merges_across = (cross_rank < left_rank) & (cross_rank <= right_rank)
            compatible[pending[merges_across]] = False
            active = ~merges_across & (
                np.minimum(left_rank, right_rank) < NO_MERGE_RANK
            )
            left_first = left_rank <= right_rank
            pending = pending[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return compatible[codes]
