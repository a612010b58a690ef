"""Byte-level BPE encoding and decoding with a given vocabulary. Neither requires a shuffle.

Texts are pre-tokenised into pieces by a pattern, and the distinct pieces of a batch are encoded together.
Pieces are bucketed by length into padded matrices. In each iteration, every row merges its leftmost
lowest-ranked pair and shrinks by one cell, and rows with no mergeable pair left are removed.
"""

from __future__ import annotations

import base64
import heapq
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from tillwatch.llm.arrays import (
    HASH_MULTIPLIER,
    make_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    make_list_array,
    ranges,
    make_struct_array,
)
from tillwatch.llm.frames import prepare, chunked_text_udf, expand_struct
from tillwatch.llm.pieces import character_kinds, pretokenize

# Sentinel used both as the rank of an unmergeable pair and as the padding token.
NO_TOKEN = np.iinfo(np.int32).max

# Merging a matrix row is quadratic in its width. Longer pieces use a heap, which gives the same merges.
ROW_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)


class PairRankTable:
    """An open-addressing hash table mapping a pair of token ids to the merged token's id, which is also its rank."""

    def __init__(self, left_ids: np.ndarray, right_ids: np.ndarray, ranks: np.ndarray):
        self.bits = (4 * len(ranks) + 1).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_TOKEN, np.int32)
        keys, slots = self._keys_and_slots(left_ids, right_ids)
        while len(keys):
            is_empty = self.keys[slots] < 0
            self.keys[slots[is_empty]] = keys[is_empty]
            inserted = self.keys[slots] == keys
            self.ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self.keys)

    def _keys_and_slots(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left_ids.astype(np.int64) << 32 | right_ids).ravel()
        return keys, (
            keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - self.bits)
        ).view(np.int64)

    def __call__(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys, slots = self._keys_and_slots(left_ids, right_ids)
        stored_keys = self.keys[slots]
        probing = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(probing):
            slots[probing] = next_slots = slots[probing] + 1 & len(self.keys) - 1
            stored_keys = self.keys[next_slots]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys >= 0)]
        return self.ranks[slots].reshape(left_ids.shape)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary whose token ids are also merge ranks. Its size is independent of the corpus."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_ranks: PairRankTable
    ranks: dict[bytes, int]
    character_kinds: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> Vocabulary:
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"A byte-level vocabulary needs a token for every byte; {len(missing)} have none."
            )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        return cls(
            pa.array(
                [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
                pa.binary(),
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            PairRankTable(*np.array(merges, np.int32).reshape(-1, 3).T),
            ranks,
            character_kinds(),
        )

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> Vocabulary:
        """Load a rank file, with one base64 token and its rank per line, from ``directory`` or ``$TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )


def _delete_cell_per_row(
    matrix: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Delete one cell per row. Return the new matrix and the flat indices of the cells shifted into the gaps."""
    height, width = matrix.shape
    rows = np.arange(height)
    return (
        np.delete(matrix, rows * width + columns).reshape(height, width - 1),
        rows * (width - 1) + columns,
    )


def _merge_rows(rows: np.ndarray, pair_ranks: PairRankTable) -> np.ndarray:
    """Apply BPE merges to each padded row of token ids until none remain. The result is padded to the same width."""
    merged = np.full_like(rows, NO_TOKEN)
    row_indices = np.arange(len(rows))
    rows = np.pad(rows, [(0, 0), (1, 1)], constant_values=NO_TOKEN)
    ranks = pair_ranks(rows[:, :-1], rows[:, 1:])
    while len(rows):
        merge_pos = ranks.argmin(axis=1)
        new_ids = ranks.take(merge_pos + np.arange(0, ranks.size, ranks.shape[1]))
        if len(done := np.flatnonzero(new_ids == NO_TOKEN)):
            merged[row_indices[done], : rows.shape[1] - 2] = rows.take(done, axis=0)[
                :, 1:-1
            ]
            active = np.flatnonzero(new_ids != NO_TOKEN)
            rows, ranks, row_indices, merge_pos, new_ids = (
                arr.take(active, axis=0)
                for arr in (rows, ranks, row_indices, merge_pos, new_ids)
            )

        rows, token_cells = _delete_cell_per_row(rows, merge_pos)
        ranks, rank_cells = _delete_cell_per_row(ranks, merge_pos)
        rows.put(token_cells, new_ids)
        ranks.put(rank_cells - 1, pair_ranks(rows.take(token_cells - 1), new_ids))
        ranks.put(rank_cells, pair_ranks(new_ids, rows.take(token_cells + 1)))
    return merged


def _merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one piece in O(n log n) time, merging the leftmost lowest-ranked pair first."""
    end_by_start = {start: start + 1 for start in range(len(piece))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_pair(boundary: int) -> None:
        if boundary in start_by_end and boundary in end_by_start:
            rank = ranks.get(piece[start_by_end[boundary] : end_by_start[boundary]])
            if rank is not None:
                heapq.heappush(
                    heap,
                    (rank, start_by_end[boundary], boundary, end_by_start[boundary]),
                )

    for boundary in range(1, len(piece)):
        push_pair(boundary)
    while heap:
        _, start, boundary, end = heapq.heappop(heap)
        if start_by_end.get(boundary) == start and end_by_start.get(boundary) == end:
            del start_by_end[boundary], end_by_start[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_pair(start)
            push_pair(end)
    return [ranks[piece[start:end]] for start, end in end_by_start.items()]


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each piece as a list of token ids. Pieces that are already in the vocabulary skip merging."""
    data, offsets = flatten_bytes(pieces)
    starts, lengths = offsets[:-1], np.diff(offsets)
    exact_ids = pc.index_in(pieces, vocabulary.tokens).fill_null(NO_TOKEN).to_numpy()
    # Write each piece's tokens from its byte offset onwards. They fit, as it never has more tokens than bytes.
    token_ids = np.full(len(data), NO_TOKEN, np.int32)
    token_ids[starts[exact_ids != NO_TOKEN]] = exact_ids[exact_ids != NO_TOKEN]

    bucket_ids = np.where(
        exact_ids == NO_TOKEN, np.searchsorted(ROW_WIDTHS, lengths), -1
    )
    for bucket_id, width in enumerate(ROW_WIDTHS):
        piece_indices = np.flatnonzero(bucket_ids == bucket_id)
        mask = np.arange(width) < lengths[piece_indices, None]
        byte_indices = ranges(starts[piece_indices], lengths[piece_indices])
        rows = np.full(mask.shape, NO_TOKEN, np.int32)
        rows[mask] = vocabulary.byte_ids[data[byte_indices]]
        token_ids[byte_indices] = _merge_rows(rows, vocabulary.pair_ranks)[mask]
    for piece_index in np.flatnonzero(bucket_ids == len(ROW_WIDTHS)):
        merged = _merge_long_piece(pieces[piece_index].as_py(), vocabulary.ranks)
        token_ids[starts[piece_index] : starts[piece_index] + len(merged)] = merged

    is_token = token_ids != NO_TOKEN
    return make_list_array(token_ids[is_token], lengths_to_offsets(is_token)[offsets])


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each text in a batch as a list of token ids."""
    pieces, text_offsets = pretokenize(texts, vocabulary.character_kinds)
    dict_encoded = pieces.dictionary_encode()
    ids, piece_offsets = flatten_lists(
        _encode_pieces(dict_encoded.dictionary, vocabulary).take(dict_encoded.indices)
    )
    return make_list_array(ids, piece_offsets[text_offsets])


def decode_lists(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """Decode each list of token ids in a batch to bytes."""
    ids, offsets = flatten_lists(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    data, token_offsets = flatten_bytes(
        tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    )
    return make_binary_array(data, token_offsets[offsets])


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each row, adding ``token_ids`` and their count, ``n_tokens``. Special tokens are not recognised.

    A null or empty text has no tokens. Texts and pieces are never truncated, and rank ties are broken
    by merging the leftmost pair first. Invalid UTF-8 is replaced with U+FFFD. Rows are encoded
    independently: duplicates are encoded again, and empty input gives empty output.

    Args:
        packed: Return the ids as one binary value of little-endian unsigned 32-bit integers instead of a list.
        round_trip: Also add the ``decoded`` column. Chaining :func:`decode` instead makes Spark encode twice.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        id_lists = encode_texts(texts, vocabulary)
        ids, offsets = flatten_lists(id_lists)
        token_ids = (
            make_binary_array(ids.to_numpy().astype("<u4").view(np.uint8), 4 * offsets)
            if packed
            else id_lists
        )
        extra_fields = (
            {"decoded": decode_lists(id_lists, vocabulary.tokens)} if round_trip else {}
        )
        return make_struct_array(
            token_ids=token_ids, n_tokens=np.diff(offsets), **extra_fields
        )

    prepare(docs.sparkSession)
    schema = (
        f"token_ids: {'binary' if packed else 'array<int>'}, n_tokens: long"
        + ", decoded: binary" * round_trip
    )
    return expand_struct(
        docs,
        chunked_text_udf(encode_batch, f"struct<{schema}>")(
            make_valid_utf8(col(text_col))
        ),
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a binary ``decoded`` column. A truncated list may end mid-character.

    Null lists, null ids and out-of-vocabulary ids decode to no bytes.
    """
    prepare(df.sparkSession)
    tokens = vocabulary.tokens

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decode_lists(id_lists, tokens)

    return df.withColumn("decoded", arrow_udf(decode_batch, "binary")(ids_col))
