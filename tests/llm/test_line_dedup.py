import random

import pytest

from giftloom.llm import queries, tables
from giftloom.llm.line_dedup import remove_repeated_lines
from tests.llm.support import make_documents_df, with_conflicting_columns
from tests.support import collect_sorted_rows, sample_data_dir


def brute_force_line_dedup(rows, window_size=3):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for window_indices in zip(
            *[nonblank_indices[offset:] for offset in range(window_size)]
        ):
            key = tuple(lines[i].strip() for i in window_indices)
            if key in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(key)
        results.append(
            (
                doc_id,
                "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_indices
                ),
                len(removed_indices),
            )
        )
    return results


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    rows = [
        (2, "x\na\nb\nc\nd\ny\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nz\nc\nd"),
        (4, "a\r\n\n b\nc"),
    ]
    spans = [{"first": 1, "last": 4}, {"first": 6, "last": 8}]
    assert collect_sorted_rows(
        remove_repeated_lines(make_documents_df(spark, rows))
    ) == [
        (1, "a\nb\nc\nd", 4, 0, []),
        (2, "x\ny", 9, 7, spans),
        (3, "a\nb\nz\nc\nd", 5, 0, []),
        (4, "", 4, 4, [{"first": 0, "last": 3}]),
    ]


@pytest.mark.parametrize("window", [1, 3])
def test_random_texts_with_hot_key_match_brute_force(spark, monkeypatch, window):
    rng = random.Random(window)
    texts = [
        "\n".join(rng.choices([*"abcdefghijk", "", " a"], k=rng.randint(1, 15)))
        for _ in range(300)
    ]
    rows = [
        (doc_id, text + "\nh\no\nt" * (doc_id % 3 == 0))
        for doc_id, text in enumerate(texts)
    ]
    monkeypatch.setattr(tables, "HOT_KEYS", 5)
    deduplicated = remove_repeated_lines(make_documents_df(spark, rows), window)
    assert collect_sorted_rows(
        deduplicated.select("doc_id", "text", "n_removed")
    ) == brute_force_line_dedup(rows, window)


def test_long_text_with_many_spans_matches_brute_force(spark):
    rows = [(1, "\n".join(f"a\nb\nc\n{i}" for i in range(30_000)))]
    deduplicated = remove_repeated_lines(make_documents_df(spark, rows))
    assert collect_sorted_rows(
        deduplicated.select("doc_id", "text", "n_removed")
    ) == brute_force_line_dedup(rows)


def test_handles_nulls_duplicate_rows_and_extra_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n\n\n\n"),
        (4, "a\nb\nc"),
        (4, "a\nb\nc"),
        (4, "d\ne\nf"),
        (None, "a\nb\nc\nz"),
    ]
    deduplicated = remove_repeated_lines(
        with_conflicting_columns(
            make_documents_df(spark, rows), "id", "row", "a.b", "n_removed"
        )
    )
    assert deduplicated.columns == [
        "doc_id",
        "text",
        "id",
        "row",
        "a.b",
        "n_removed",
        "n_lines",
        "removed_spans",
    ]
    assert collect_sorted_rows(deduplicated.select("doc_id", "text")) == [
        (None, "z"),
        *rows[:-1],
    ]
    assert collect_sorted_rows(
        deduplicated.select("id", "row", "n_removed").distinct()
    ) == [("extra", "extra", n) for n in (0, 3)]
    assert (
        collect_sorted_rows(remove_repeated_lines(make_documents_df(spark, []))) == []
    )


def test_query_matches_brute_force(spark):
    data_dir = sample_data_dir("sf0.01")
    expected = brute_force_line_dedup(
        collect_sorted_rows(
            queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    assert (
        collect_sorted_rows(
            queries.deduplicated_lines(spark, data_dir).select(
                "doc_id", "text", "n_removed"
            )
        )
        == expected
    )
    assert any(n_removed for _, _, n_removed in expected)
