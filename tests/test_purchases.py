import math
from dataclasses import replace

import pytest

from giftloom.errors import InvalidInputError
from giftloom.operators import affinity, matrix, sheets
from giftloom.operators.purchases import parse_purchases, rejected_purchases
from giftloom.plans.purchases import (
    IncrementalMatrix,
    read_catalogue,
    export_sparse,
    load_purchase_matrix,
    quarantine_purchases,
)
from giftloom.queries.purchases import holdout_split
from giftloom.queries.purchases_sql import RATINGS
from giftloom.runtime import MAX_BROADCAST_KEYS, create_local_df
from giftloom.sources import schemas
from tests.support import (
    assert_same_rows,
    day,
    make_events_df,
    with_line_numbers,
    purchase,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def make_catalogue(spark, *lines):
    return sheets.clean_catalogue(
        create_local_df(spark, with_line_numbers(*lines), schemas.ITEM_CATALOGUE)
    )


def test_parses_purchase_entries_and_counts(spark):
    gains = ["A*3\tB", None, "F\t", "D*2*9", "E* 4 ", "C*\tC*1.5\tC*-2", "*5"]
    events = make_events_df(
        spark, *[purchase(account, gain) for account, gain in enumerate(gains)]
    )
    assert collect_sorted_rows(
        parse_purchases(events).select("account_id", "entry_no", "item", "cnt")
    ) == [
        (0, 1, "shop_A", 3),
        (0, 2, "shop_B", 1),
        (1, 1, "shop", 1),
        (2, 1, "shop_F", 1),
        (2, 2, "shop", 1),
        (3, 1, "shop_D", 2),
        (4, 1, "shop_E", 4),
        (5, 3, "shop_C", -2),
        (6, 1, "shop", 5),
    ]


def test_keeps_only_free_purchases_since_history_start(spark):
    events = make_events_df(
        spark,
        purchase(1, "A", paid=5),
        purchase(2, "A", paid=None),
        purchase(3, "A", time="07-31"),
        purchase(4, "A", time="08-01"),
    )
    assert collect_sorted_rows(parse_purchases(events).select("account_id")) == [(4,)]


def test_rejections_report_first_matching_cause(spark):
    events = make_events_df(
        spark, purchase(None, "A*", None), purchase(1, "A*", None), purchase(2, "A*\tB")
    )
    assert collect_sorted_rows(
        rejected_purchases(events).select("account_id", "cause")
    ) == [
        (None, "null_account"),
        (1, "null_reason"),
        (2, "bad_count"),
    ]


def test_strict_mode_fails_on_malformed_counts_only(spark, tmp_path, workspace):
    guest_inputs = write_tables(
        spark, tmp_path / "guests", game_events=[purchase(None, "A*2")]
    )
    assert quarantine_purchases(guest_inputs, workspace, strict=True).count() == 1
    malformed_inputs = write_tables(
        spark, tmp_path / "malformed", game_events=[purchase(None, "A*x")]
    )
    with pytest.raises(InvalidInputError, match=r"A\*x"):
        quarantine_purchases(malformed_inputs, workspace, strict=True)


def test_single_pass_returns_matrix_and_rejections_including_duplicates(awkward):
    events = awkward["game_events"].union(awkward["game_events"])
    catalogue = read_catalogue(awkward)
    matrix_df, rejected_df = matrix.build_matrix_and_rejections(events, catalogue)
    assert not matrix_df.isEmpty() and not rejected_df.isEmpty()
    assert_same_rows(matrix_df, matrix.interaction_matrix(events, catalogue))
    assert_same_rows(rejected_df, rejected_purchases(events))


def test_matrix_groups_outfits_by_class_and_drops_refunded_items(spark):
    catalogue = make_catalogue(
        spark,
        ("购买服装_a", "hats"),
        ("购买服装_b", "hats"),
        ("shop_A", "x"),
        ("shop_A", "y"),
    )
    events = make_events_df(
        spark,
        purchase(1, "a*2\tb\tunlisted", "购买服装"),
        purchase(1, "A*2\tA*-2"),
        purchase(2, "A\ta"),
    )
    assert collect_sorted_rows(matrix.interaction_matrix(events, catalogue)) == [
        (1, "hats", 3),
        (2, "shop_A", 1),
    ]


@pytest.mark.parametrize("limit", [0, 100])
def test_matrix_for_accounts_matches_with_and_without_broadcast(spark, setting, limit):
    setting(MAX_BROADCAST_KEYS, limit)
    events = make_events_df(
        spark, purchase(1, "A*2"), purchase(2, "A"), purchase(None, "A")
    )
    accounts = create_local_df(spark, [(1,), (1,), (None,), (3,)], schemas.ACCOUNTS)
    matrix_df = matrix.build_matrix_for_accounts(
        events, make_catalogue(spark, ("shop_A", "x")), accounts
    )
    assert collect_sorted_rows(matrix_df) == [(1, "shop_A", 2)]


def test_sheets_report_unused_lines(spark):
    lines = with_line_numbers(
        ("a", "x"), ("a", "y"), ("a", None), (None, "x"), ("b", "x")
    )
    catalogue, gift_map = (
        create_local_df(spark, lines, schema)
        for schema in (schemas.ITEM_CATALOGUE, schemas.GIFT_MAP)
    )
    columns = "line_no", "problem", "used_line_no"
    assert collect_sorted_rows(
        sheets.unused_catalogue_lines(catalogue).select(*columns)
    ) == [
        (1, "overridden", 2),
        (3, "ignored", 2),
        (4, "ignored", None),
    ]
    assert collect_sorted_rows(sheets.unused_gift_map_lines(gift_map).select(*columns))[
        0
    ] == (2, "overridden", 1)


def test_scaling_treats_missing_entries_as_zero(spark):
    cells = [
        (1, "all", 2),
        (2, "all", 4),
        (3, "all", 6),
        (1, "some", 2),
        (2, "some", 8),
    ]
    cells += [(account, "flat", 5) for account in (1, 2, 3)]
    ratings_df = matrix.filter_rated(
        matrix.with_ratings(create_local_df(spark, cells, schemas.MATRIX))
    ).drop("cnt")
    assert collect_sorted_rows(ratings_df) == [
        (1, "some", 0.25),
        (2, "all", 0.5),
        (2, "some", 1.0),
        (3, "all", 1.0),
    ]


def test_holdout_samples_20_percent_of_ratings(spark, medium):
    split = holdout_split(spark, medium.folder).toArrow()
    assert_same_rows(split.drop_columns("is_test"), run_sql(RATINGS, medium.folder))
    split_pdf = split.to_pandas()
    for group in [
        split_pdf,
        *[rows for _, rows in split_pdf.groupby("item") if len(rows) >= 100],
    ]:
        assert abs(group.is_test.sum() - 0.2 * len(group)) <= 2 * math.sqrt(len(group))


def test_holdout_depends_on_seed_not_partitioning(spark):
    ratings_df = spark.range(500).selectExpr(
        "id AS account_id", "'a' AS item", "1.0 AS rating"
    )
    split = collect_sorted_rows(matrix.with_holdout(ratings_df, seed=1))
    assert split == collect_sorted_rows(
        matrix.with_holdout(ratings_df.repartition(3), seed=1)
    )
    assert split != collect_sorted_rows(matrix.with_holdout(ratings_df, seed=2))


def test_sparse_export_indexes_accounts_and_items_without_ratings(spark, workspace):
    cells = [(2**40, "b", 1.0), (5, "a", 0.0), (7, "b", 0.5), (7, "B", 1.0)]
    entries = export_sparse(
        create_local_df(spark, cells, "account_id bigint, item string, rating double"),
        workspace,
    )
    assert collect_sorted_rows(entries.select("entry_no", "row_no", "column_no")) == [
        (0, 1, 0),
        (1, 1, 2),
        (2, 2, 2),
    ]
    (export_dir,) = workspace.folder.find("sparse_matrix/commit=*")
    assert collect_sorted_rows(spark.read.parquet((export_dir / "accounts").path)) == [
        (5, 0),
        (7, 1),
        (2**40, 2),
    ]
    assert collect_sorted_rows(spark.read.parquet((export_dir / "items").path)) == [
        ("B", 0),
        ("a", 1),
        ("b", 2),
    ]


def test_incremental_merge_is_idempotent_and_retains_negative_totals(spark, folder):
    stored_matrix = IncrementalMatrix(folder, make_catalogue(spark, ("shop_A", "x")))
    refund = make_events_df(spark, purchase(1, "A*-3", time="09-05"))
    assert stored_matrix.merge("monday", refund)
    assert stored_matrix.read().isEmpty()
    assert stored_matrix.merge(
        "tuesday", make_events_df(spark, purchase(1, "A*2"), purchase(1, "A*2"))
    )
    assert not stored_matrix.merge("monday", refund)
    assert collect_sorted_rows(stored_matrix.read()) == [(1, "shop_A", 1, day("09-05"))]
    assert stored_matrix.applied() == ["monday", "tuesday"]


def test_loads_stored_matrix_instead_of_event_log(small, folder):
    inputs_without_log = replace(
        small, locations={"game_events": "nowhere"}, matrix=folder.path
    )
    with pytest.raises(InvalidInputError, match="no stored matrix"):
        load_purchase_matrix(inputs_without_log)
    IncrementalMatrix(folder, read_catalogue(small)).merge(
        "history", small["game_events"]
    )
    for kwargs in ({}, {"accounts": small["score_requests"], "without_excluded": True}):
        assert_same_rows(
            load_purchase_matrix(inputs_without_log, **kwargs),
            load_purchase_matrix(small, **kwargs),
        )


def test_loads_wide_csv_instead_of_event_log(small, tmp_path):
    (tmp_path / "wide.csv").write_text("#account_id,a,b\n1,2.0,-1.0\n2,0.0,0.0\n")
    assert collect_sorted_rows(
        load_purchase_matrix(replace(small, matrix=str(tmp_path / "wide.csv")))
    ) == [(1, "a", 2)]


def test_cooccurrence_counts_sum_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(affinity, "ACCOUNTS_PER_PIECE", 7)
    monkeypatch.setattr(affinity, "ITEMS_PER_PIECE", 3)
    buyers = {f"item{step}": set(range(0, 40, step)) for step in range(1, 10)}
    matrix_df = create_local_df(
        spark,
        [(account, item, 1) for item in buyers for account in buyers[item]],
        schemas.MATRIX,
    )
    expected = [
        (a, b, len(buyers[a] & buyers[b])) for a in buyers for b in buyers if a <= b
    ]
    assert collect_sorted_rows(affinity.count_item_cooccurrences(matrix_df)) == expected
