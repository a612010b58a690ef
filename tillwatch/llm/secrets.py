"""Detect and redact credentials in text, using only built-in Spark functions and no shuffle.

Three regexes match known secret formats. In addition, a sliding window scans every long run of a
character class and reports the spans with high Shannon entropy, unless the run matches the
allow-list.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    flatten,
    greatest,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

# Known secret formats, in the order used to break ties between spans with the same start.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
HEX_KEY_PATTERN = "[0-9a-f]{32,}"
MIN_ASSIGNED_VALUE_LENGTH = 8


@dataclass(frozen=True)
class CharacterClass:
    """Rule that flags any ``window`` consecutive ASCII ``characters`` with entropy >= ``min_bits`` per character."""

    kind: str
    characters: str
    window: int
    min_bits: float


# A random window has about 3.6 bits of entropy per character for hex and 4.25 for base64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "[0-9A-Fa-f]", window=32, min_bits=3.0),
    CharacterClass("entropy_base64", "[A-Za-z0-9+/_-]", window=24, min_bits=4.0),
)

# Known false positives of the entropy check. A pattern may match anywhere in a run.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^[0-9]+$",  # numbers
    r"^[A-Z]?[a-z/_-]+$|^[A-Z/_-]+$",  # long words, paths and constants
    r"^[a-z]*+(?:[A-Z][a-z]{2,}+){1,16}+$",  # camel-case names
    r"(?i)example|placeholder|changeme|dummy",  # documentation placeholders
    r"(?i)abcdefghij|0123456789",  # alphabets
)

SPANS_TYPE = "array<struct<start: int, end: int>>"

# Prefix sums are computed in blocks of this size to avoid copying a long match list once per match.
PREFIX_SUM_BLOCK_SIZE = 64


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it at every use."""
    return transform(array(value), body)[0]


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def _prefix_sums(numbers: Column) -> Column:
    def scan_blocks(blocks: Column, block_sums: Column) -> Column:
        def scan_block(block: Column, block_index: Column) -> Column:
            return _let(
                _array_sum(F.slice(block_sums, 1, block_index)),
                lambda carry: transform(
                    block, lambda _, i: carry + _array_sum(F.slice(block, 1, i + 1))
                ),
            )

        return flatten(transform(blocks, scan_block))

    blocks = transform(
        sequence(lit(1), size(numbers), lit(PREFIX_SUM_BLOCK_SIZE)),
        lambda start: F.slice(numbers, start, PREFIX_SUM_BLOCK_SIZE),
    )
    return _let(
        blocks,
        lambda slices: _let(
            transform(slices, _array_sum), lambda sums: scan_blocks(slices, sums)
        ),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``value``, ``start`` and ``end``, with offsets in code points.

    Spark does not return match positions, so they are computed as prefix sums of the match and gap lengths.
    """

    def to_match_struct(value: Column, end: Column) -> Column:
        return struct(
            value.alias("value"), (end - length(value)).alias("start"), end.alias("end")
        )

    def add_positions(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        strides = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        ends = when(size(values) > 0, _let(strides, _prefix_sums)).otherwise(
            array().cast("array<int>")
        )
        return zip_with(values, ends, to_match_struct)

    return _let(regexp_extract_all(text, lit(pattern), 0), add_positions)


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _append_or_merge_span(spans: Column, start: Column, end: Column) -> Column:
    """Append a span, merging it with the last if they overlap or are adjacent. Spans must arrive sorted by start."""
    last = try_element_at(spans, lit(-1))
    merged = array_append(
        F.slice(spans, 1, size(spans) - 1),
        _span(last["start"], greatest(last["end"], end)),
    )
    return when(last["end"] >= start, merged).otherwise(
        array_append(spans, _span(start, end))
    )


def _high_entropy_spans(run: Column, rule: CharacterClass) -> Column:
    """Return the spans of a run that are covered by high-entropy windows.

    A window of n characters with counts c has entropy log n - (sum of c log c) / n. Each step of the
    window changes two counts, so that sum (the ``load`` field) is updated incrementally. It is stored as
    a fixed-point integer to avoid drift on long runs. The counts use one byte per ASCII code.
    """
    scale = 1 << 32
    entropy_terms = [
        round(count * math.log2(count) * scale) if count else 0
        for count in range(rule.window + 1)
    ]
    term_lookup = array(*(lit(term).cast("long") for term in entropy_terms))
    byte_lookup = array(*(lit(bytes([count])) for count in range(rule.window + 1)))
    max_term_sum = (
        math.floor(rule.window * (math.log2(rule.window) - rule.min_bits) * scale)
        + rule.window
    )

    def update_histogram(histogram: Column, code: Column, delta: int) -> Column:
        return _let(
            F.ascii(substring(histogram["counts"], code + 1, 1).cast("string")),
            lambda count: struct(
                overlay(
                    histogram["counts"], byte_lookup[count + delta], code + 1
                ).alias("counts"),
                (
                    histogram["load"] - term_lookup[count] + term_lookup[count + delta]
                ).alias("load"),
            ),
        )

    def scan_windows(codes: Column) -> Column:
        def advance_window(state: Column, index: Column) -> Column:
            def build_next_state(histogram: Column) -> Column:
                end = run["start"] + index + 1
                is_high_entropy = (index + 1 >= rule.window) & (
                    histogram["load"] <= max_term_sum
                )
                spans = when(
                    is_high_entropy,
                    _append_or_merge_span(state["spans"], end - rule.window, end),
                ).otherwise(state["spans"])
                return struct(histogram.alias("tally"), spans.alias("spans"))

            is_full = index >= rule.window
            after_eviction = when(
                is_full,
                update_histogram(state["tally"], codes[index - rule.window], -1),
            ).otherwise(state["tally"])
            return _let(
                _let(
                    after_eviction,
                    lambda histogram: update_histogram(histogram, codes[index], 1),
                ),
                build_next_state,
            )

        empty_histogram = struct(
            lit(bytes(128)).alias("counts"), lit(0).cast("long").alias("load")
        )
        initial_state = struct(
            empty_histogram.alias("tally"), array().cast(SPANS_TYPE).alias("spans")
        )
        return aggregate(
            sequence(lit(0), size(codes) - 1),
            initial_state,
            advance_window,
            lambda state: state["spans"],
        )

    return _let(
        transform(split(run["value"], ""), lambda character: F.ascii(character)),
        scan_windows,
    )


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return each secret's ``kind``, ``start`` and exclusive ``end`` in code points, sorted by start, then kind.

    Kinds are ordered ``assign``, ``access`` and ``hex``, which span their whole regex match, followed by
    the entropy-based kinds in ``classes``. The allow-list applies only to the entropy-based kinds.
    """
    if any(not 1 < rule.window < 128 for rule in classes):
        raise ValueError("A window holds 2 to 127 characters.")
    text = coalesce(text, lit(""))
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def has_min_value_length(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    def find_entropy_spans(rule: CharacterClass) -> Column:
        runs = _find_matches(text, f"{rule.characters}{{{rule.window},}}")
        candidates = F.filter(runs, lambda run: ~run["value"].rlike(allow_pattern))
        return flatten(
            transform(candidates, lambda run: _high_entropy_spans(run, rule))
        )

    spans_by_kind = [
        (
            "assign",
            F.filter(_find_matches(text, ASSIGNMENT_PATTERN), has_min_value_length),
        ),
        ("access", _find_matches(text, ACCESS_KEY_PATTERN)),
        ("hex", _find_matches(text, HEX_KEY_PATTERN)),
        *((rule.kind, find_entropy_spans(rule)) for rule in classes),
    ]
    kinds = lit([kind for kind, _ in spans_by_kind])

    def to_sort_keys(spans: Column, kind_index: int) -> Column:
        return transform(
            spans, lambda span: array(span["start"], lit(kind_index), span["end"])
        )

    def to_secret_struct(key: Column) -> Column:
        return struct(
            kinds[key[1]].alias("kind"), key[0].alias("start"), key[2].alias("end")
        )

    sort_keys = concat(
        *(
            to_sort_keys(spans, kind_index)
            for kind_index, (_, spans) in enumerate(spans_by_kind)
        )
    )
    return transform(sort_array(sort_keys), to_secret_struct)


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    text: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column with each row's :func:`secret_spans`. Spans of different kinds may overlap or coincide.

    Null or empty text yields an empty array, and texts and runs are never truncated. Rows are processed
    independently: duplicate rows get identical results, and empty input yields empty output.
    """
    return docs.withColumn("secrets", secret_spans(col(text), classes, allow_list))


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    text: str = "text",
) -> DataFrame:
    """Replace each merged span of secrets with ``placeholder``. All rows are kept, and null text stays null."""
    original = col(text)

    def replace_spans(spans: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(original))
        gaps = zip_with(
            starts, ends, lambda start, end: substring(original, start + 1, end - start)
        )
        return when(size(spans) > 0, array_join(gaps, placeholder)).otherwise(original)

    merged_spans = aggregate(
        secret_spans(original, classes, allow_list),
        array().cast(SPANS_TYPE),
        lambda acc, span: _append_or_merge_span(acc, span["start"], span["end"]),
    )
    return docs.withColumn(text, _let(merged_spans, replace_spans))
