"""Byte-pair encoding (BPE) by dynamic programming over the prefixes of a piece of text.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes.
Each prefix therefore has exactly one valid last token: the one that ends there and forms a valid pair with the
last token of the remaining prefix. The table of last tokens is append-only. After an edit, only nearby tokens are
re-encoded, and the existing tokens on either side are reused once they form valid pairs with the new ones.
"""

import struct
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise

from fleet_alarms.llm.pieces import PreTokenizer, next_boundary, previous_boundary

_CHARS_PER_CHUNK = 1 << 16
_MAX_CACHED_LENGTH = 64
_NO_TOKEN = -1

# An automaton transition: the transition table of the next state (the longest input suffix that is a token prefix),
# and, for each token ending here, its id, its negated length and a cache of which tokens it may follow.
_Step = tuple[dict, list[tuple[int, int, dict[int, bool]]]]


def _pack(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _common_prefix_length(first: Sequence, second: Sequence) -> int:
    """Return the length of the longest common prefix of two sequences."""
    mismatches = (i for i, (a, b) in enumerate(zip(first, second)) if a != b)
    return next(mismatches, min(len(first), len(second)))


class PrefixEncoder:
    """BPE encoder for a vocabulary of ranked byte strings. Ranks are the token ids, and lower ranks merge first.

    An automaton with lazily built transitions finds the tokens that end at each byte. Encoded pieces and pair
    validity checks are also cached. Each cache is cleared entirely when it reaches `memo_size` entries.
    """

    def __init__(self, ranks: dict[bytes, int], memo_size: int = 400_000) -> None:
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._ranks = ranks
        self._longest = max(map(len, ranks))
        self._memo_size = memo_size
        self._token_starts = {
            token[:end] for token in ranks for end in range(len(token) + 1)
        }
        self._split = PreTokenizer()
        self._steps: dict[bytes, dict[int, _Step]] = defaultdict(dict)
        self._may_follow: dict[int, dict[int, bool]] = defaultdict(dict)
        self._packed: dict[str, bytes] = {}
        self._n_pairs = 0

    def encode(self, text: str) -> bytes:
        """Encode `text` into token ids, packed as little-endian unsigned 32-bit integers."""
        chunks = []
        start = 0
        get_cached = self._packed.get
        while start < len(text):
            end = next_boundary(text, start + _CHARS_PER_CHUNK)
            pieces = self._split(text[start:end])
            chunks.append(
                b"".join(
                    [get_cached(piece) or self._pack_piece(piece) for piece in pieces]
                )
            )
            start = end
        return b"".join(chunks)

    def edit(self, packed: bytes, start: int, end: int, replacement: str) -> bytes:
        """Return the packed token ids after replacing code points `[start, end)` of an encoded text.

        The text is re-split between the nearest guaranteed piece boundaries. Only changed pieces are re-encoded,
        and within a long piece only the region near the edit.
        """
        ids = list(struct.unpack(f"<{len(packed) // 4}I", packed))
        text = self._bytes(ids).decode()
        offsets = self._offsets(ids)
        left = previous_boundary(text, start)
        right = next_boundary(text, end)
        old = self._split(text[left:right])
        new = self._split(text[left:start] + replacement + text[end:right])
        n_prefix = _common_prefix_length(old, new)
        n_suffix = _common_prefix_length(old[n_prefix:][::-1], new[n_prefix:][::-1])
        old_starts = list(
            accumulate(
                (len(piece.encode()) for piece in old),
                initial=len(text[:left].encode()),
            )
        )
        boundaries = [
            bisect_left(offsets, offset)
            for offset in old_starts[n_prefix : len(old_starts) - n_suffix]
        ]
        old_ids = [ids[low:high] for low, high in pairwise(boundaries)] or [[]]
        new_ids = [
            self._mend(piece.encode(), old_ids[0], old_ids[-1])
            for piece in new[n_prefix : len(new) - n_suffix]
        ]
        return b"".join(
            map(_pack, [ids[: boundaries[0]], *new_ids, ids[boundaries[-1] :]])
        )

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """Return the last token of every prefix of `piece`, starting with the empty prefix.

        `known` holds the leading table entries to reuse from a previously encoded piece with a common prefix.
        """
        table = list(known or [_NO_TOKEN])
        transitions = (
            self._step(piece, len(table) - 1)[0] if known else self._steps[b""]
        )
        for byte in piece[len(table) - 1 :]:
            transitions, matches = transitions.get(byte) or transitions.setdefault(
                byte, self._step(piece, len(table))
            )
            for token, offset, pair_cache in matches:
                if (
                    (is_valid := pair_cache.get(table[offset]))
                    or is_valid is None
                    and self._judge(table[offset], token)
                ):
                    table.append(token)
                    break
        return table

    def _merged(self, data: bytes) -> list[int]:
        """Return the token ids for `data` by backtracking through its last-token table."""
        ids = []
        end = len(data)
        table = self.last_tokens(data)
        tokens = self.tokens
        while end:
            ids.append(table[end])
            end -= len(tokens[table[end]])
        return ids[::-1]

    def _mend(self, piece: bytes, head: list[int], tail: list[int]) -> list[int]:
        """Re-encode `piece`, reusing token ids from any common prefix with `head` and common suffix with `tail`.

        The window between the reused tokens is encoded and expanded until the pairs at both boundaries are valid.
        """
        if piece in self._ranks:
            return [self._ranks[piece]]
        prefix_len = _common_prefix_length(piece, self._bytes(head))
        suffix_len = _common_prefix_length(
            piece[prefix_len:][::-1], self._bytes(tail)[::-1]
        )
        head_offsets = self._offsets(head)
        tail_offsets = self._offsets(reversed(tail))
        n_head = bisect_right(head_offsets, prefix_len)
        n_tail = bisect_right(tail_offsets, suffix_len)
        margin = 2
        while True:
            n_head = max(n_head - margin, 0)
            n_tail = max(n_tail - margin, 0)
            margin = 2 * margin
            middle = self._merged(
                piece[head_offsets[n_head] : len(piece) - tail_offsets[n_tail]]
            )
            head_valid = not n_head or self._is_valid_pair(head[n_head - 1], middle[0])
            tail_valid = not n_tail or self._is_valid_pair(middle[-1], tail[-n_tail])
            if head_valid and tail_valid:
                return head[:n_head] + middle + tail[len(tail) - n_tail :]

    def _bytes(self, ids: Iterable[int]) -> bytes:
        return b"".join(self.tokens[token] for token in ids)

    def _offsets(self, ids: Iterable[int]) -> list[int]:
        return list(accumulate((len(self.tokens[token]) for token in ids), initial=0))

    def _pack_piece(self, piece: str) -> bytes:
        """Encode a piece and cache it if short. A piece in the vocabulary maps directly to its id, skipping merges."""
        if len(self._packed) >= self._memo_size:
            self._packed.clear()
        data = piece.encode()
        packed = _pack(
            [self._ranks[data]] if data in self._ranks else self._merged(data)
        )
        if len(data) <= _MAX_CACHED_LENGTH:
            self._packed[piece] = packed
        return packed

    def _step(self, piece: bytes, length: int) -> _Step:
        suffixes = [
            piece[start:length]
            for start in range(max(length - self._longest, 0), length + 1)
        ]
        state = next(suffix for suffix in suffixes if suffix in self._token_starts)
        tokens = [
            self._ranks[suffix]
            for suffix in suffixes
            if suffix and suffix in self._ranks
        ]
        return self._steps[state], [
            (token, -len(self.tokens[token]), self._may_follow[token])
            for token in tokens
        ]

    def _judge(self, prev_token: int, token: int) -> bool:
        self._n_pairs += 1
        if self._n_pairs % self._memo_size == 0:
            for pair_cache in self._may_follow.values():
                pair_cache.clear()
        return self._may_follow[token].setdefault(
            prev_token, self._is_valid_pair(prev_token, token)
        )

    def _is_valid_pair(self, *pair: int) -> bool:
        """Return whether applying BPE merges to the concatenated bytes of two tokens reproduces the same pair."""
        expected = [self.tokens[token] for token in pair if token != _NO_TOKEN]
        parts = [bytes([byte]) for byte in b"".join(expected)]
        unmergeable = 1 << 32
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, unmergeable)
                for left, right in pairwise(parts)
            ]
            if min(ranks) == unmergeable:
                break
            merge_idx = ranks.index(min(ranks))
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        return parts == expected
