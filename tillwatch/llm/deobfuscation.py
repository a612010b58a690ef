"""Deobfuscation of leetspeak, spaced-out letters and elongated words with a noisy channel model.

A text span that shows any of these patterns is treated as a lattice: each character may decode to itself,
to a lookalike letter, or to nothing. The Viterbi algorithm finds the path that minimises the sum of the
channel cost and the cost under a character language model trained on the corpus. Ordinary words
have only one candidate and are copied through.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from tillwatch.llm.arrays import (
    lengths_to_offsets,
    fields,
    flatten_bytes,
    find_true_runs,
)
from tillwatch.llm.frames import iter_chunks, prepare, chunked_text_udf

# Maps each leetspeak character to the letters it commonly replaces.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

# Characters inserted to break up a word. A space counts as a separator only between single characters.
SEPARATORS = "*-._"

# Channel costs in nats. A skipped character also incurs no language model cost.
LOOKALIKE_COST = 1.5
LITERAL_SYMBOL_COST = 4.0
SEPARATOR_SKIP_COST = 0.5
SEPARATOR_AS_SPACE_COST = 3.0
ELONGATION_COST = 1.5
DOUBLED_LETTER_COST = 8.0

# Model symbols: 0 for a word boundary, then a to z, then five buckets shared by all other letters.
SYMBOL_BITS = 5
CONTEXT_LENGTH = 3
CONTEXT_MASK = (1 << SYMBOL_BITS * CONTEXT_LENGTH) - 1

# There are no letters at or above this code point, so the lookup tables can end here.
MAX_CODE_POINT = 0x33FFF


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables by code point: model ``symbols``, and masks for ``lookalikes`` and separators (``breakers``)."""

    symbols: np.ndarray
    lookalikes: np.ndarray
    breakers: np.ndarray

    @classmethod
    def build(cls) -> Alphabet:
        code_points = np.arange(MAX_CODE_POINT + 1)
        is_letter = np.array(
            [
                unicodedata.category(chr(code_point))[0] in "LM"
                for code_point in code_points.tolist()
            ]
        )
        symbols = np.where(is_letter, 27 + code_points % 5, 0).astype(np.uint8)
        symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
        return cls(
            symbols,
            *(
                np.isin(code_points, [ord(char) for char in chars])
                for chars in (LOOKALIKES, SEPARATORS)
            ),
        )


def _lowercase_and_concat(texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray]:
    """Lowercase and concatenate the texts, each ending in a newline. Return the string, code points and offsets."""
    lines = pc.binary_join_element_wise(
        pc.utf8_lower(texts.fill_null("").cast(pa.string())), "", "\n"
    )
    joined = str(flatten_bytes(lines)[0], "utf-8")
    code_points = np.minimum(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), MAX_CODE_POINT
    ).astype(np.int64)
    return joined, code_points, lengths_to_offsets(pc.utf8_length(lines).to_numpy())


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], alphabet: Alphabet
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << SYMBOL_BITS * (CONTEXT_LENGTH + 1), np.int64)
    for chunk in iter_chunks(batches):
        symbols = alphabet.symbols[_lowercase_and_concat(chunk["text"])[1]]
        symbols = symbols[(symbols | np.roll(symbols, 1)) > 0]
        # Contexts never cross a word boundary, so the counts do not depend on how rows are batched.
        ngrams = symbols.astype(np.int32)
        in_word = np.ones(len(symbols), bool)
        for lag in range(1, CONTEXT_LENGTH + 1):
            lagged = np.roll(symbols, lag)
            in_word &= lagged > 0
            ngrams |= (lagged * in_word).astype(np.int32) << SYMBOL_BITS * lag
        counts += np.bincount(ngrams, minlength=len(counts))
    observed = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed, "n": counts[observed]})


def _compute_smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Return each symbol's negative log probability given each context, using interpolated Witten-Bell smoothing."""
    num_symbols = 1 << SYMBOL_BITS
    probs = np.full(num_symbols, 1 / num_symbols)
    for context_length in range(CONTEXT_LENGTH + 1):
        ngram_counts = counts.reshape(-1, *[num_symbols] * (context_length + 1)).sum(
            axis=0
        )
        num_types = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (ngram_counts + num_types * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_types
        )
    return -np.log(probs).astype(np.float32).ravel()


def _get_char_candidates(
    span: str, position: int, is_letter: bool
) -> list[tuple[str, float]]:
    """Return the candidate decodings of one character with their channel costs. A space is a word boundary."""
    char = span[position]
    if is_letter:
        return [(char, 0.0)]
    if char in LOOKALIKES:
        return [
            *((letter, LOOKALIKE_COST) for letter in LOOKALIKES[char]),
            (" ", LITERAL_SYMBOL_COST),
        ]
    return [(" ", SEPARATOR_AS_SPACE_COST), ("", SEPARATOR_SKIP_COST)]


@dataclass(frozen=True)
class Deobfuscator:
    """A character language model with ``costs`` indexed by context and symbol. It takes 5 MB for any corpus."""

    alphabet: Alphabet
    costs: np.ndarray

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a lowercase span. Each Viterbi state is a (context, last letter) pair."""
        costs = memoryview(self.costs)
        symbols = memoryview(self.alphabet.symbols)
        states: dict[tuple[int, str], tuple[float, tuple | None]] = {
            (0, " "): (0.0, None)
        }
        for position, char in enumerate(span + " "):
            at_end = position == len(span)
            candidates = (
                [(" ", 0.0)]
                if at_end
                else _get_char_candidates(span, position, symbols[ord(char)] > 0)
            )
            is_elongated = char * 3 in span[max(position - 2, 0) : position + 3]
            repeat_cost = ELONGATION_COST if is_elongated else DOUBLED_LETTER_COST
            transitions = []
            for (context, last_letter), (cost, path) in states.items():
                for letter, channel_cost in candidates:
                    if not letter or letter == last_letter == " ":
                        transitions.append(
                            (cost + channel_cost, (context, last_letter), path)
                        )
                        continue
                    if letter == last_letter:
                        transitions.append(
                            (
                                cost + channel_cost + repeat_cost,
                                (context, last_letter),
                                path,
                            )
                        )
                    ngram = context << SYMBOL_BITS | symbols[ord(letter)]
                    next_state = (0 if letter == " " else ngram & CONTEXT_MASK, letter)
                    transitions.append(
                        (cost + channel_cost + costs[ngram], next_state, (letter, path))
                    )
            states = {}
            for cost, state, path in transitions:
                if state not in states or cost < states[state][0]:
                    states[state] = (cost, path)

        letters, path = [], states[0, " "][1]
        while path:
            letter, path = path
            letters.append(letter)
        return "".join(reversed(letters)).strip()

    def _suspect_stretches(
        self, code_points: np.ndarray, is_letter: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the spans of words and inner separators that look obfuscated. ``code_points`` must end in a newline."""

        def peek(mask: np.ndarray, offset: int) -> np.ndarray:
            return np.roll(mask, -offset)

        is_lookalike = self.alphabet.lookalikes[code_points]
        is_word_char = is_letter | is_lookalike
        is_isolated = is_word_char & ~peek(is_word_char, -1) & ~peek(is_word_char, 1)
        is_letter_gap = (
            (code_points == ord(" ")) & peek(is_isolated, -1) & peek(is_isolated, 1)
        )
        is_separator = is_letter_gap & (
            peek(is_letter_gap, -2) | peek(is_letter_gap, 2)
        ) | self.alphabet.breakers[code_points] & peek(is_word_char, -1) & peek(
            is_word_char, 1
        )
        equals_next = np.append(code_points[:-1] == code_points[1:], False)
        is_exclamation = (code_points == ord("!")) & ~peek(is_letter, 1)
        adjacent_to_letter = peek(is_letter, -1) | peek(is_letter, 1)
        is_suspect = (
            is_separator | is_lookalike & ~is_exclamation
        ) & adjacent_to_letter | is_letter & equals_next & peek(equals_next, 1)

        starts, stops = find_true_runs(
            is_word_char | is_separator, np.array([0, len(code_points)])
        )
        suspect_indices = np.unique(
            np.searchsorted(starts, np.flatnonzero(is_suspect), "right") - 1
        )
        return starts[suspect_indices], stops[suspect_indices]

    def restore(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate each text in a batch into lowercase words separated only by spaces."""
        joined, code_points, offsets = _lowercase_and_concat(texts)
        is_letter = self.alphabet.symbols[code_points] > 0
        restored = np.where(is_letter, code_points, ord(" ")).astype("<u4")
        decode_cache: dict[str, np.ndarray] = {}
        for start, stop in zip(
            *(
                positions.tolist()
                for positions in self._suspect_stretches(code_points, is_letter)
            )
        ):
            span = joined[start:stop]
            if span not in decode_cache:
                decode_cache[span] = np.frombuffer(
                    self.decode(span).ljust(len(span)).encode("utf-32-le"), "<u4"
                )
            restored[start:stop] = decode_cache[span]
        restored_text = str(restored, "utf-32-le")
        return pa.array(
            [
                restored_text[start:stop].strip()
                for start, stop in pairwise(offsets.tolist())
            ],
            pa.string(),
        )


def train_deobfuscator(docs: DataFrame, text_col: str = "text") -> Deobfuscator:
    """Train the character language model on all texts. Each task emits one count table of bounded size."""
    prepare(docs.sparkSession)
    alphabet = Alphabet.build()
    texts = docs.select(make_valid_utf8(col(text_col)).alias("text"))
    partial_counts = texts.mapInArrow(
        lambda batches: _count_ngrams(batches, alphabet), "gram long, n long"
    )
    ngrams, counts = fields(
        partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow(), "gram", "n"
    )
    return Deobfuscator(
        alphabet,
        _compute_smoothed_costs(
            np.bincount(ngrams, counts, 1 << SYMBOL_BITS * (CONTEXT_LENGTH + 1))
        ),
    )


def deobfuscate_text(
    docs: DataFrame, deobfuscator: Deobfuscator, text_col: str = "text"
) -> DataFrame:
    """Add a ``restored`` column of deobfuscated, space-separated lowercase words. A null text gives an empty string."""
    prepare(docs.sparkSession)
    return docs.withColumn(
        "restored",
        chunked_text_udf(deobfuscator.restore, "string")(
            make_valid_utf8(col(text_col))
        ),
    )
