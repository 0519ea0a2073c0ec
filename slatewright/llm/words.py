"""Vectorized tokenization of texts into words, represented as byte ranges and 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slatewright.llm.batches import (
    from_binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_binary_array,
)

# Separator bytes for the two tokenization modes. Non-ASCII characters are always part of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """A batch of texts split on ``separators``. Text ``i`` has the words ``offsets[i]`` up to ``offsets[i + 1]``."""

    def __init__(self, texts: pa.Array, separators: bytes):
        # Append a separator to every text so that no word spans two texts.
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", separators[:1]
        )
        self.data, self.text_offsets = from_binary_array(terminated)
        word_byte_table = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(self.data.tobytes().translate(word_byte_table), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self._words_and_gaps = to_binary_array(
            self.data, np.append(boundaries, len(self.data))
        )
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.lengths = self.ends - self.starts
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self.owners = offsets_to_parent_indices(self.offsets)

    def take(self, positions: np.ndarray) -> pa.Array:
        """Return the bytes of the words at ``positions``."""
        return self._words_and_gaps.take(2 * positions)

    def hashes(self) -> np.ndarray:
        return self.hash_bytes(self.starts, self.lengths)

    def hash_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each byte range, reading it in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = mix64(
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_ranges = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_ranges] - 1) // 8
        range_indices = np.repeat(long_ranges, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
        chunks = (
            uint64_view[starts[range_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[range_indices] - chunk_offsets, 8)]
        )
        hashes[long_ranges] += np.add.reduceat(
            mix64(mix64(chunks) + chunk_offsets.astype(np.uint64)),
            lengths_to_offsets(n_extra_chunks)[:-1],
        )
        return mix64(hashes)

    def windows(self, max_width: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each width up to ``max_width`` with the hashes of the n-grams starting at each word.

        N-grams may cross text boundaries; use ``fits`` to select the valid ones.
        """
        word_hashes = np.concatenate([self.hashes(), np.zeros(max_width, np.uint64)])
        hashes = np.zeros(len(self.starts), np.uint64)
        for width in range(1, max_width + 1):
            hashes = (
                hashes * _HASH_MULTIPLIER
                + word_hashes[width - 1 : width - 1 + len(hashes)]
            )
            yield width, hashes

    def fits(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the ``positions`` where an n-gram of ``width`` words stays within one text."""
        return positions + width <= self.offsets[self.owners[positions] + 1]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of every shingle of ``width`` words.

        A shorter text with at least one word yields a single shingle.
        """
        short_starts = self.offsets[:-1][(self.counts > 0) & (self.counts < width)]
        short_widths = self.counts[self.owners[short_starts]]
        short_hashes = np.zeros(len(short_starts), np.uint64)
        for current_width, hashes in self.windows(width):
            short_hashes[short_widths == current_width] = hashes[
                short_starts[short_widths == current_width]
            ]
        hashes[short_starts] = short_hashes
        shingle_starts = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, self.counts > 0)
        )
        return shingle_starts, hashes[shingle_starts]

    def characters_before(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert ``byte_offsets`` to code point offsets relative to the start of their texts."""
        continuation_offsets = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.text_offsets[text_indices]
        return (
            byte_offsets
            - text_starts
            - (
                np.searchsorted(continuation_offsets, byte_offsets)
                - np.searchsorted(continuation_offsets, text_starts)
            )
        )


class HashSet:
    """Sorted hashes with a bitmap prefilter on their leading bits, which rejects most non-members in one lookup."""

    def __init__(self, sorted_hashes: np.ndarray):
        prefix_bits = min(max(len(sorted_hashes).bit_length() + 5, 16), 26)
        self._ordered = sorted_hashes
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[sorted_hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``hashes`` and into the set for every pair of equal hashes."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        match_starts = np.searchsorted(self._ordered, hashes[candidates], "left")
        match_counts = (
            np.searchsorted(self._ordered, hashes[candidates], "right") - match_starts
        )
        return np.repeat(candidates, match_counts), concat_ranges(
            match_starts, match_counts
        )
