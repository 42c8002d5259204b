"""Helpers for building small synthetic test corpora."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Column names the operators use internally, included to test for name collisions.
CONFLICTING_COLUMN_NAMES = "row words hash hashes score digest toxic family start anchor count length piece fingerprint _word".split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocabulary)}{rng.choice(['', '', 'é', 'ß.'])}"
        for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows with null, empty, whitespace-only, short, repetitive and very long text, plus a duplicate row."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "One  two ",
        "la " * 700,
        "x" * 1500,
        "😀 日本語 " * 90,
    ]
    rows = list(
        enumerate([*texts, random_text(-1, 40_000), random_text(999, 80)], first_id)
    )
    return [*rows, rows[-1]]


def documents(spark, rows: list[tuple]):
    """Build a multi-partition DataFrame with extra columns, adding a null-ID row unless ``rows`` is empty."""
    df = spark.createDataFrame(
        [*rows, (None, random_text(999, 80))] if rows else [], DOCUMENTS_SCHEMA
    )
    return df.selectExpr(
        "*", *[f"nullif(doc_id % 2, 0) AS {name}" for name in CONFLICTING_COLUMN_NAMES]
    )


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
