"""Small synthetic corpora covering edge cases, and brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.helpers import make_df

# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "block doc id kept n_links n_removed node offset place score secrets size spans token_ids".split()
PASSTHROUGH_COLUMNS = "node place it's.odd".split()


def table(spark, rows, schema_ddl):
    """Build a multi-partition DataFrame from tuples, adding extra columns with conflicting names."""
    schema = StructType.fromDDL(schema_ddl)
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, *PASSTHROUGH_COLUMNS], lit("extra")
    )
    return (
        make_df(spark, (dict(zip(schema.names, row)) for row in rows), schema)
        .repartition(3)
        .withColumns(extra_columns)
    )


def documents(spark, rows):
    return table(spark, rows, "doc_id long, text string, lang string, source string")


def collect_and_check_passthrough(df):
    """Collect rows as dicts, asserting that column names are unique and passthrough columns are unchanged."""
    assert max(Counter(df.columns).values()) == 1
    rows = df.toArrow().to_pylist()
    assert all(row[name] == "extra" for row in rows for name in PASSTHROUGH_COLUMNS)
    return rows


def random_text(
    rng: random.Random, num_words: int, syllables="ka lo mi ne pu ra si to ve zu é ж"
) -> str:
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng, rng.randint(1, 2))
    return " ".join(words)


def make_corpus_with_duplicates(seed: int = 0) -> list[tuple]:
    """Generate exact and near duplicates, shared passages, long and periodic texts, and edge cases with shuffled ids."""
    rng = random.Random(seed)
    original = random_text(rng, 300)
    passage = random_text(rng, 70)
    long_text = random_text(rng, 20_000)
    variant = apply_random_edits(rng, original, 4)
    texts = [
        *[original] * 5,
        *(
            apply_random_edits(rng, rng.choice([original, variant]), rng.randint(1, 7))
            for _ in range(40)
        ),
        *(
            f"{random_text(rng, rng.randint(0, 60))} {passage} {random_text(rng, rng.randint(0, 9))}"
            for _ in range(30)
        ),
        *(random_text(rng, num_words) for num_words in (1, 4, 49, 50, 200)),
        *(" ".join(passage.split()[:num_words]) for num_words in (49, 50, 51)),
        *(original.replace(" ", separator) for separator in ("\t\n", "\x0b", "\xa0")),
        *(long_text, apply_random_edits(rng, long_text, 30), long_text[70_000:90_000]),
        *(
            "a " * 500,
            "a " * 60,
            "a b " * 90,
            "x" * 49,
            "x" * 50,
            "x" * 3000,
            "\0" * 80,
            "\0" * 70,
        ),
        *(
            random_text(rng, 60) * 3,
            "two words",
            "two  words",
            None,
            None,
            "",
            "",
            " \n",
        ),
    ]
    ids = rng.sample(range(-50, 400), len(texts))
    repeated_text = random_text(rng, 80)
    edge_case_rows = [
        (None, original),
        (None, None),
        (500, repeated_text),
        (500, repeated_text),
        (500, f"{passage} {repeated_text}"),
        (2**62, repeated_text),
    ]
    return [*zip(ids, texts), *edge_case_rows]


def brute_force_removal_masks(rows: list[tuple], window_size: int) -> list[list[bool]]:
    """Return a mask per (id, sequence) row, marking positions covered by a window that also occurs under a smaller id."""
    min_id_by_window = {}
    for doc_id, sequence in rows:
        for start in (
            range(len(sequence) - window_size + 1) if doc_id is not None else ()
        ):
            window = sequence[start : start + window_size]
            min_id_by_window[window] = min(min_id_by_window.get(window, doc_id), doc_id)
    masks = [[False] * len(sequence) for _, sequence in rows]
    for (doc_id, sequence), mask in zip(rows, masks):
        for start in (
            range(len(sequence) - window_size + 1) if doc_id is not None else ()
        ):
            if min_id_by_window[sequence[start : start + window_size]] < doc_id:
                mask[start : start + window_size] = [True] * window_size
    return masks


def mask_to_spans(mask: list[bool]) -> list[dict]:
    boundaries = [
        index
        for index, pair in enumerate(zip([False, *mask], [*mask, False]))
        if pair[0] != pair[1]
    ]
    return [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


def brute_force_duplicate_groups(rows: list[tuple], is_similar) -> list[tuple]:
    """Return (id, neighbor count, connected component id, kept flag) for each (id, item) row."""
    adjacency = [
        [
            j
            for j, (other_id, other_item) in enumerate(rows)
            if i != j
            and None not in (row_id, other_id)
            and is_similar(item, other_item)
        ]
        for i, (row_id, item) in enumerate(rows)
    ]
    labels = [row_id for row_id, _ in rows]
    while labels != (
        new_labels := [
            min(labels[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    ):
        labels = new_labels
    return [
        (row_id, len(neighbors), label, row_id == label)
        for (row_id, _), neighbors, label in zip(rows, adjacency, labels)
    ]
