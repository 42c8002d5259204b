import re

from millwatch.llm import staging
from millwatch.llm.decontamination import find_contamination, drop_contaminated
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    get_physical_plan,
    random_text,
    collect_sorted_tuples,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def get_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def test_matches_brute_force_near_threshold(spark):
    items = [
        (n, f"Which of the following is true? {random_text(n, 3 + 4 * n)}")
        for n in range(25)
    ]
    items += [
        (30, items[3][1]),
        items[4],
        (31, None),
        (32, " ?! "),
        (33, "One"),
        (None, random_text(999, 80)),
    ]
    rows = make_edge_case_rows(10_000)
    for item_id, text in items[:25]:
        words = text.split()
        for start in range(len(words) // 5 + 2):
            perturbed_text = " | ".join(words[start:]).replace("w", "W")
            rows.append(
                (
                    100 * item_id + start,
                    f"{random_text(start + 50, 60)} {perturbed_text}\n{random_text(start, 2)}",
                )
            )
    doc_shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    item_shingles = {
        item_id: get_shingles(text)
        for item_id, text in items[:-1]
        if get_shingles(text)
    }
    scores = [
        (d, i, len(doc_shingles[d] & item_shingles[i]) / len(item_shingles[i]))
        for d in doc_shingles
        for i in item_shingles
    ]

    matches_df = find_contamination(
        documents(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert collect_sorted_tuples(
        matches_df, "doc_id", "item_id", "containment"
    ) == sort_rows(row for row in scores if row[2] >= 0.8)
    assert any(containment == 0.8 for *_, containment in scores) and any(
        0.78 < containment < 0.8 for *_, containment in scores
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(matches_df))


def test_drops_only_contaminated_rows_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(staging, "BROADCAST_ROWS", -1)
    docs_df = documents(
        spark,
        [
            (1, f"{random_text(1, 30_000)} {random_text(2, 14)}"),
            (2, None),
            (3, "fine"),
            (3, "fine"),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame([(7, random_text(2, 14))], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        (2, None),
        (3, "fine"),
        (3, "fine"),
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, [(1, "a b")]), spark.createDataFrame([], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    assert (
        find_contamination(
            documents(spark, []), spark.createDataFrame([(1, "a b")], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
