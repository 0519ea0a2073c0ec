"""Vectorized encoding and decoding with a SentencePiece BPE model.

The ``sentencepiece`` package is only used to load the model file on the driver; executors do not need it.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewright.llm.batches import (
    from_binary_array,
    from_list_array,
    map_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
    to_binary_array,
    to_list_array,
    to_struct_array,
)
from slatewright.llm.columns import with_derived_columns

_SPACE_MARK = "▁"
_NO_MERGE = np.iinfo(np.int32).max
# Vectorized merging rescans a word up to once per character, which is quadratic. Above this length a heap is faster.
_LONG_WORD_LENGTH = 512
# Detects unsupported models: any that normalizes text or handles whitespace differently encodes this differently.
_PROBE_TEXT = "  Two  spaces,\ta ﬁligature, Ａ, é, 2024\r\n\U0001f9ec and <s> "


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary as arrays. A symbol is a piece id, or the bitwise NOT of an out-of-vocabulary code point."""

    symbol_of_character: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    pair_results: np.ndarray
    byte_ids: np.ndarray
    is_byte: np.ndarray
    opens_with_space: np.ndarray
    surfaces: pa.Array
    end_id: int

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a BPE model with byte fallback and no text normalization; raise ValueError for any other model."""
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        all_ids = list(range(len(processor)))
        is_byte = np.array(processor.is_byte(all_ids))
        is_special = (
            is_byte
            | processor.is_control(all_ids)
            | processor.is_unknown(all_ids)
            | processor.is_unused(all_ids)
        )
        vocab = {
            processor.id_to_piece(i).replace(_SPACE_MARK, " "): i
            for i in all_ids
            if not is_special[i]
        }
        if (
            is_byte.sum() != 256
            or processor.eos_id() < 0
            or any(" " in piece.lstrip(" ") for piece in vocab)
        ):
            raise ValueError(
                f"{path} needs byte fallback and an end id, and no piece that spans words."
            )

        char_to_symbol = ~np.arange(0x110000, dtype=np.int32)
        surfaces = [
            processor.decode([i]).encode() if is_special[i] else b"" for i in all_ids
        ]
        merges = {np.iinfo(np.int64).max: 0}
        for piece, piece_id in vocab.items():
            surfaces[piece_id] = piece.encode()
            if len(piece) == 1:
                char_to_symbol[ord(piece)] = piece_id
            for split in range(1, len(piece)):
                if piece[:split] in vocab and piece[split:] in vocab:
                    merges[vocab[piece[:split]] << 32 | vocab[piece[split:]]] = piece_id
        byte_ids = np.array(
            [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)],
            np.int32,
        )
        for value, byte_id in enumerate(byte_ids):
            surfaces[byte_id] = bytes([value])

        pairs, merged_ids = np.array(sorted(merges.items())).T.copy()
        ranks = np.unique(-np.array(processor.get_score(all_ids)), return_inverse=True)[
            1
        ]
        has_leading_space = ~is_special & [
            surface.startswith(b" ") for surface in surfaces
        ]
        merge_tables = (char_to_symbol, pairs, ranks[merged_ids], merged_ids)
        model = cls(
            *merge_tables,
            byte_ids,
            is_byte,
            has_leading_space,
            pa.array(surfaces),
            processor.eos_id(),
        )
        if model.encode(pa.array([_PROBE_TEXT]))[0].as_py() != processor.encode(
            _PROBE_TEXT, add_eos=True
        ):
            raise ValueError(f"{path} is not a BPE model that leaves text as it is.")
        return model

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, followed by the EOS id. Each distinct word is encoded only once."""
        texts = pc.replace_substring(
            texts.cast(pa.binary()).fill_null(b""), _SPACE_MARK, " "
        )
        prefixes = pc.if_else(pc.equal(texts, b""), b"", b" ")
        data, text_offsets = from_binary_array(
            pc.binary_join_element_wise(prefixes, texts, b"")
        )
        is_word_start = np.append((data == ord(" ")) & run_start_mask(data), True)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)

        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = from_list_array(
            self._encode_words(words.dictionary).take(words.indices)
        )
        id_offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)]
        return to_list_array(
            np.insert(ids, id_offsets[1:], self.end_id),
            id_offsets + np.arange(len(id_offsets)),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Null and out-of-vocabulary ids are ignored."""
        ids, offsets = from_list_array(id_lists)
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.end_id
        ).astype(np.int32)
        data, piece_offsets = from_binary_array(self.surfaces.take(ids))

        # Strip the prefix space added during encoding from the first non-empty piece of each text.
        text_offsets = piece_offsets[offsets]
        non_empty_rows = np.flatnonzero(np.diff(text_offsets))
        first_pieces = (
            np.searchsorted(piece_offsets, text_offsets[non_empty_rows], "right") - 1
        )
        space_offsets = text_offsets[
            non_empty_rows[self.opens_with_space[ids[first_pieces]]]
        ]
        decoded = to_binary_array(
            np.delete(data, space_offsets),
            text_offsets - np.searchsorted(space_offsets, text_offsets),
        )
        if self._bytes_are_whole(ids, offsets):
            return decoded.cast(pa.string())
        return pa.array(
            [
                self._decode_broken(ids[start:end])
                for start, end in zip(offsets, offsets[1:])
            ],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points = np.frombuffer(
            from_binary_array(words)[0].tobytes().decode().encode("utf-32-le"), "<i4"
        )
        lengths = pc.utf8_length(words.cast(pa.large_string())).to_numpy()
        symbols = self.symbol_of_character[code_points].astype(np.int64)
        offsets = lengths_to_offsets(lengths)

        short_positions = np.flatnonzero(
            np.repeat(lengths <= _LONG_WORD_LENGTH, lengths)
        )
        merged = self._merge_together(
            symbols[short_positions],
            short_positions,
            offsets_to_parent_indices(offsets)[short_positions],
        )
        for word_idx in np.flatnonzero(lengths > _LONG_WORD_LENGTH):
            merged.append(
                self._merge_long(
                    symbols[offsets[word_idx] : offsets[word_idx + 1]],
                    offsets[word_idx],
                )
            )
        keep_mask = np.zeros(len(symbols), bool)
        for positions, merged_symbols in merged:
            keep_mask[positions], symbols[positions] = True, merged_symbols

        oov_code_points = code_points[symbols < 0]
        token_counts = keep_mask.astype(np.int64)
        token_counts[symbols < 0] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], oov_code_points, "right"
        )
        ids = np.repeat(symbols, token_counts).astype(np.int32)
        ids[ids < 0] = self.byte_ids[
            np.frombuffer(
                oov_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
            )
        ]
        return to_list_array(ids, lengths_to_offsets(token_counts)[offsets])

    def _look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merge rank and merged piece id of each symbol pair."""
        pairs = left << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return (
            np.where(self.pairs[indices] == pairs, self.pair_ranks[indices], _NO_MERGE),
            self.pair_results[indices],
        )

    def _merge_together(
        self, symbols: np.ndarray, positions: np.ndarray, word_ids: np.ndarray
    ) -> list[tuple]:
        """Repeatedly merge each word's leftmost best-ranked pair; return the remaining positions and symbols."""
        ranks = np.full_like(symbols, _NO_MERGE)
        merged_ids = np.zeros_like(symbols)
        changed, finished = np.arange(len(symbols)), []
        while len(symbols):
            changed = changed[(changed >= 0) & (changed < len(symbols) - 1)]
            changed = changed[word_ids[changed] == word_ids[changed + 1]]
            ranks[changed], merged_ids[changed] = self._look_up(
                symbols[changed], symbols[changed + 1]
            )

            word_starts = np.flatnonzero(run_start_mask(word_ids))
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), word_starts
            )
            can_merge = best_pairs >> 32 != _NO_MERGE
            is_active = np.repeat(can_merge, np.diff(word_starts, append=len(word_ids)))
            finished.append((positions[~is_active], symbols[~is_active]))

            left = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[left], ranks[left], is_active[left + 1] = (
                merged_ids[left],
                _NO_MERGE,
                False,
            )
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            positions = positions[remaining]
            word_ids = word_ids[remaining]
            ranks = ranks[remaining]
            merged_ids = merged_ids[remaining]
            left = np.searchsorted(remaining, left)
            changed = np.concatenate([left - 1, left])
        return finished

    def _merge_long(
        self, word: np.ndarray, offset: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge a single long word using a heap, in the same merge order as ``_merge_together``."""
        symbols, size = word.tolist(), len(word)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        ranks, merged_ids = (
            array.tolist() for array in self._look_up(word[:-1], word[1:])
        )
        heap = [
            entry
            for entry in zip(ranks, range(size), symbols, symbols[1:], merged_ids)
            if entry[0] != _NO_MERGE
        ]
        heapq.heapify(heap)
        while heap:
            _, pos, left, right, merged_id = heapq.heappop(heap)
            if (
                symbols[pos] != left
                or next_pos[pos] == size
                or symbols[next_pos[pos]] != right
            ):
                continue
            symbols[pos], symbols[next_pos[pos]] = merged_id, None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left_pos in (prev_pos[pos], pos):
                if left_pos >= 0 and next_pos[left_pos] < size:
                    left = symbols[left_pos]
                    right = symbols[next_pos[left_pos]]
                    pair_idx = self.pairs.searchsorted(left << 32 | right)
                    if self.pairs[pair_idx] == left << 32 | right:
                        rank = self.pair_ranks.item(pair_idx)
                        merged_id = self.pair_results.item(pair_idx)
                        heapq.heappush(heap, (rank, left_pos, left, right, merged_id))
        positions = [pos for pos, symbol in enumerate(symbols) if symbol is not None]
        return offset + np.array(positions), np.array(
            [symbols[pos] for pos in positions]
        )

    def _bytes_are_whole(self, ids: np.ndarray, offsets: np.ndarray) -> bool:
        """Return whether every run of byte pieces is valid UTF-8 on its own, which always holds for encoder output."""
        positions = np.flatnonzero(self.is_byte[ids])
        is_run_start = run_start_mask(
            positions - np.arange(len(positions))
        ) | run_start_mask(np.searchsorted(offsets, positions, "right"))
        data, _ = from_binary_array(self.surfaces.take(ids[positions]))
        runs = to_binary_array(
            data, np.append(np.flatnonzero(is_run_start), len(positions))
        )
        try:
            runs.cast(pa.large_string())
        except pa.ArrowInvalid:
            return False
        return True

    def _decode_broken(self, ids: np.ndarray) -> str:
        """Decode ids that may be invalid UTF-8, such as model output. Invalid bytes become replacement characters."""
        runs = np.split(ids, np.flatnonzero(np.diff(self.is_byte[ids])) + 1)
        text = "".join(
            b"".join(self.surfaces.take(run).to_pylist()).decode(
                errors="surrogateescape"
            )
            for run in runs
        )
        non_empty_ids = ids[pc.binary_length(self.surfaces.take(ids)).to_numpy() > 0]
        return text[self.opens_with_space[non_empty_ids[:1]].sum() :].translate(
            dict.fromkeys(range(0xDC80, 0xDD00), "�")
        )


def encode_texts(
    documents: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Add ``ids``, the token ids of the full text followed by the EOS id. Null and empty texts get only the EOS id.

    Among pairs of equal rank, the leftmost is merged first. Rows are encoded independently, without a shuffle.
    """
    return documents.withColumn(
        "ids",
        _apply_model(documents, model, text_column, PieceModel.encode, "array<int>"),
    )


def decode_ids(df: DataFrame, model: PieceModel, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``, the text decoded from the token ids. A null or empty list decodes to an empty string."""
    return df.withColumn(
        "decoded", _apply_model(df, model, ids_column, PieceModel.decode, "string")
    )


def encode_and_decode(
    documents: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Run ``encode_texts`` and ``decode_ids`` in one pass, to show the text a model will actually be trained on."""

    def round_trip(model: PieceModel, texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        return to_struct_array(ids=ids, decoded=model.decode(ids))

    result = _apply_model(
        documents, model, text_column, round_trip, "ids array<int>, decoded string"
    )
    return with_derived_columns(
        documents,
        result,
        lambda result: {"ids": result["ids"], "decoded": result["decoded"]},
    )


def _apply_model(
    df: DataFrame,
    model: PieceModel,
    column: str,
    func: Callable[[PieceModel, pa.Array], pa.Array],
    return_type: str,
) -> Column:
    broadcast_fields = df.sparkSession.sparkContext.broadcast(vars(model))
    return map_slices(
        F.col(column),
        lambda values: func(PieceModel(**broadcast_fields.value), values),
        return_type,
    )
