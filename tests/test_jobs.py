import json
from datetime import timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from giftloom import cli
from giftloom.errors import ModelNotFoundError, OutOfOrderRunError
from giftloom.models.store import get_factor_tables
from giftloom.plans import candidates, daily, prediction, upkeep
from giftloom.plans.purchases import read_catalogue, load_purchase_matrix
from giftloom.queries.offers import job_statuses, rollback_model
from giftloom.sources.event_exports import write_exports
from giftloom.sources.inputs import Inputs
from giftloom.sources.wide_matrix import read_wide_cells
from tests.support import (
    AS_OF,
    at,
    day,
    login,
    with_line_numbers,
    payment,
    purchase,
    collect_sorted_rows,
    write_tables,
)


def write_game_inputs(spark, folder, extra_events, **overrides):
    """Write inputs for three tenured players who each bought one item and can be offered three others."""
    tables = {
        "game_events": [purchase(account_id, "seen") for account_id in (1, 2, 3)]
        + extra_events,
        "players": [(account_id, at("01-01")) for account_id in (1, 2, 3)],
        "item_catalogue": with_line_numbers(
            ("shop_seen", "X"), ("a", "X"), ("b", "Y"), ("c", "Y")
        ),
        "gift_map": with_line_numbers(("X1", "01"), ("Y1", "02"), ("Y2", "03")),
        "player_factors": [
            (account_id, 1, [float(account_id)], 0.0) for account_id in (1, 2, 3)
        ],
        "item_factors": [(item, 1, [1.0], 0.0) for item in "abc"],
    }
    return write_tables(spark, folder, **tables | overrides)


def list_workspace_files(workspace, *subdirs):
    return sorted(
        path
        for subdir in subdirs
        for path in (Path(workspace.folder.path) / subdir).rglob("*")
    )


def test_missing_ledger_is_empty_but_corrupt_ledger_raises(spark, tmp_path, workspace):
    base_inputs = write_game_inputs(spark, tmp_path, [login(1, "11-01 09:00")])
    inputs_without_ledger = Inputs(
        spark, base_inputs.folder, {"cooldown_ledger": str(tmp_path / "elsewhere")}
    )
    # Simulate a corrupt ledger file.
    (tmp_path / "cooldown_ledger.parquet").write_text("not a Parquet file")
    with pytest.raises(Py4JJavaError):
        candidates.build_candidates(base_inputs, workspace, AS_OF)
    status = candidates.build_candidates(inputs_without_ledger, workspace, AS_OF)
    assert status == (
        "candidates",
        True,
        1,
        "",
        candidates.candidate_list_path(workspace, AS_OF),
    )
    (file,) = Path(status.location).glob("*.csv")
    assert file.read_text() == "#account_id\n1\n"
    assert [
        row[1]
        for row in collect_sorted_rows(workspace.statuses().select("time", "succeeded"))
    ] == [False, True]


def test_daily_run_without_candidates_fails_but_refreshes_ledger(
    spark, tmp_path, workspace
):
    inputs = write_game_inputs(
        spark, tmp_path, [login(1, "11-01 09:00")], cooldown_ledger=[(1, None)]
    )
    assert [status.succeeded for status in daily.run_day(inputs, workspace, AS_OF)] == [
        False,
        False,
    ]
    assert collect_sorted_rows(daily.build_daily_summary(workspace, AS_OF)) == [
        (1, day("11-01"), "stamped", None, None)
    ]


def test_prediction_without_model_or_offers_leaves_ledger_unchanged(
    spark, tmp_path, workspace
):
    inputs = write_game_inputs(spark, tmp_path, [], score_requests=[(99,)])
    inputs_without_factors = Inputs(
        spark, inputs.folder, {"item_factors": str(tmp_path / "nowhere")}
    )
    accounts_df = inputs["score_requests"]
    statuses = [
        prediction.predict(inputs_without_factors, workspace, accounts_df, AS_OF),
        prediction.predict(
            inputs, workspace, accounts_df, AS_OF, prediction.promoted_model
        ),
        prediction.predict(inputs, workspace, accounts_df, AS_OF),
    ]
    assert not any(status.succeeded for status in statuses)
    for status, expected_detail in zip(
        statuses, ["no item factors", "Production", "empty"]
    ):
        assert expected_detail in status.detail
    assert workspace.ledger.latest() is None


def test_daily_run_resumes_from_persisted_report_after_delivery_failure(
    spark, tmp_path, workspace
):
    def fail_delivery(report):
        raise ConnectionError("the back end is down")

    inputs = write_game_inputs(
        spark, tmp_path / "tables", [login(1, "11-01 09:00"), login(2, "11-01 09:00")]
    )
    with pytest.raises(ConnectionError):
        daily.run_day(inputs, workspace, AS_OF, deliver=fail_delivery)
    assert collect_sorted_rows(
        workspace.reports.read().select("account_id", "gifts_id")
    ) == [
        ("1", ["02", "01", "03"]),
        ("2", ["02", "01", "03"]),
    ]
    assert workspace.ledger.read().isEmpty()

    missing_inputs = Inputs(spark, str(tmp_path / "gone"))
    delivered_reports = []
    report_files = list_workspace_files(workspace, "reports")
    statuses = daily.run_day(
        missing_inputs,
        workspace,
        AS_OF + timedelta(hours=2),
        deliver=delivered_reports.append,
    )
    assert [(status.succeeded, status.rows) for status in statuses] == [
        (True, 2),
        (True, 2),
    ]
    assert collect_sorted_rows(workspace.ledger.read().drop("status")) == [
        (1, None),
        (2, None),
    ]
    assert list_workspace_files(workspace, "reports") == report_files

    files_before_rerun = list_workspace_files(workspace, "reports", "ledger")
    assert (
        daily.run_day(inputs, workspace, AS_OF, deliver=delivered_reports.append)
        == statuses
    )
    assert list_workspace_files(workspace, "reports", "ledger") == files_before_rerun
    assert len(delivered_reports) == 1


def test_next_run_delivers_pending_report_and_out_of_order_run_raises(
    spark, tmp_path, workspace
):
    def fail_delivery(report):
        raise ConnectionError("the back end is down")

    inputs = write_game_inputs(
        spark,
        tmp_path,
        [login(1, "11-01 09:00"), login(1, "11-02 09:00"), login(2, "11-02 09:00")],
    )
    with pytest.raises(ConnectionError):
        daily.run_day(inputs, workspace, AS_OF, deliver=fail_delivery)
    delivered_reports = []
    daily.run_day(
        inputs, workspace, at("11-02 10:00"), deliver=delivered_reports.append
    )
    assert [
        collect_sorted_rows(report.select("account_id")) for report in delivered_reports
    ] == [[("1",)], [("2",)]]
    with pytest.raises(OutOfOrderRunError):
        daily.run_day(inputs, workspace, at("10-31 10:00"))
    assert all(status.succeeded for status in daily.run_day(inputs, workspace, AS_OF))
    assert collect_sorted_rows(workspace.ledger.read().drop("status")) == [
        (1, day("11-02")),
        (2, None),
    ]


def test_replay_matches_sequential_daily_runs(spark, tmp_path, workspace):
    login_times = {
        1: ["10-20 09:00", "10-20 12:00", "10-28 09:00"],
        2: ["10-20 10:00"],
        3: ["10-21 09:00", "10-28 09:00"],
    }
    inputs = write_game_inputs(
        spark,
        tmp_path,
        [
            login(account_id, time)
            for account_id in login_times
            for time in login_times[account_id]
        ],
    )
    for run_date in ("10-20", "10-21", "10-28"):
        daily.run_day(inputs, workspace, at(f"{run_date} 10:00"))
    replayed_df = daily.replay_days(inputs, workspace, day("10-20"), day("10-28"))
    offers = collect_sorted_rows(replayed_df.select("account_id", "run_date"))
    assert offers == collect_sorted_rows(
        daily.read_reported_offers(workspace).select("account_id", "run_date")
    )
    assert len(offers) == 4
    replayed_ledger_df = spark.read.parquet(
        (workspace.folder / "replayed_ledger").path
    ).drop("commit")
    assert (
        collect_sorted_rows(replayed_ledger_df)
        == collect_sorted_rows(workspace.ledger.read().drop("status"))
        == [(1, None), (3, day("10-28"))]
    )


@pytest.fixture
def two_versions(spark, tmp_path):
    """Write two model versions: 9 ranks items a, b, c for two accounts; 10 ranks them in reverse for one account."""
    items_by_version = {9: "cba", 10: "abc"}
    item_factors = [
        (item, version, [weight], 0.0)
        for version in items_by_version
        for weight, item in enumerate(items_by_version[version])
    ]
    player_factors = [(1, 9, [1.0], 0.0), (2, 9, [1.0], 0.0), (1, 10, [1.0], 0.0)]
    return write_game_inputs(
        spark,
        tmp_path,
        [],
        item_factors=item_factors,
        player_factors=player_factors,
        score_requests=[(1,), (1,), (2,)],
    )


def test_newer_version_is_served_only_on_request_after_rollback(spark, two_versions):
    assert [
        row[:4]
        for row in collect_sorted_rows(rollback_model(spark, two_versions.folder))
    ] == [
        ("named", "1", 10, ["c", "b", "a"]),
        ("promoted", "1", 9, ["a", "b", "c"]),
        ("promoted", "2", 9, ["a", "b", "c"]),
    ]


def test_cli_supports_rollback_and_explicit_version_and_output_path(
    spark, two_versions, workspace, tmp_path, capsys
):
    def run_cli(*args):
        cli.main(
            [*args, "--data", two_versions.folder, "--workspace", workspace.folder.path]
        )
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    store = workspace.models()
    assert store.adopt(
        get_factor_tables(two_versions).all(), load_purchase_matrix(two_versions)
    ) == [9, 10]
    factor_files = list_workspace_files(workspace, "models/gift_ranker")
    assert [run_cli("promote", version)["succeeded"] for version in ("9", "11")] == [
        True,
        False,
    ]
    assert (
        not run_cli("predict", "--model", "11")["succeeded"]
        and workspace.ledger.latest() is None
    )
    location = run_cli(
        "predict", "--model", "10", "--output", str(tmp_path / "elsewhere")
    )["location"]
    assert location.startswith(str(tmp_path / "elsewhere"))
    assert collect_sorted_rows(
        spark.read.json(location).select("result.#account_id")
    ) == [(["1"],)]
    assert collect_sorted_rows(store.registered().select("version_text", "stage")) == [
        ("10", "Archived"),
        ("9", "Production"),
    ]
    assert list_workspace_files(workspace, "models/gift_ranker") == factor_files


def test_job_statuses_reports_three_failures_without_candidates(spark, tmp_path):
    inputs = write_game_inputs(
        spark, tmp_path, [], cooldown_ledger=[(1, None), (2, day("10-01"))]
    )
    assert collect_sorted_rows(job_statuses(spark, inputs.folder)) == [
        (call_no, False, 0, 1) for call_no in (1, 2, 3)
    ]


def test_draft_catalogue_includes_proposals_and_can_be_loaded(
    spark, tmp_path, workspace
):
    special_chars = ' "odd",\n\\'
    baskets = {
        1: f"a\tb\tc\tpair\t{special_chars}",
        2: "a\tpair",
        3: "alone\tback\tback*-1",
    }
    events = [purchase(*basket) for basket in baskets.items()]
    catalogue_rows = with_line_numbers(*[(f"shop_{x}", x * 2) for x in "abcd"])
    inputs = write_tables(
        spark, tmp_path, game_events=events, item_catalogue=catalogue_rows
    )
    proposals_df, path = upkeep.draft_catalogue(inputs, workspace)
    assert collect_sorted_rows(proposals_df) == [
        (f"shop_{special_chars}", 1, "shop_b", 1.0, "bb"),
        ("shop_alone", 1, None, None, None),
        ("shop_pair", 2, "shop_a", 1.0, "aa"),
    ]
    draft_df = read_catalogue(Inputs(spark, "unused", {"item_catalogue": path})).select(
        "item", "fine_class"
    )
    assert collect_sorted_rows(draft_df) == [
        (f"shop_{special_chars}", "bb"),
        *[row[1:] for row in catalogue_rows],
        ("shop_pair", "aa"),
    ]


def test_promoting_missing_version_raises(workspace):
    assert workspace.models().next_version() == 1
    with pytest.raises(ModelNotFoundError):
        workspace.models().promote(1)


def test_promotion_is_idempotent(small, workspace):
    first_result = collect_sorted_rows(upkeep.promote_latest_versions(small, workspace))
    assert (
        collect_sorted_rows(upkeep.promote_latest_versions(small, workspace))
        == first_result
    )


def test_cli_trains_model_then_runs_daily_job(spark, small, workspace, capsys):
    path_args = ["--data", small.folder, "--workspace", workspace.folder.path]
    daily_args = ["daily", *path_args, "--as-of", "2020-11-01T10:00", "--experiment"]
    assert cli.main(daily_args) == 1
    grid_args = [
        "--factors",
        "4",
        "--regularization",
        "1",
        "--learning-rate",
        "1",
        "--iterations",
        "2",
    ]
    assert cli.main(["train", *path_args, *grid_args]) == 0
    assert cli.main(daily_args) == 0
    status = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert (status["job"], status["rows"]) == (
        "prediction",
        workspace.reports.read().count(),
    )
    assert collect_sorted_rows(
        workspace.reports.read().select("ab_group").distinct()
    ) == [("A",), ("B",)]


def test_cli_scores_account_list_and_exports_ledger(spark, tmp_path, workspace, capsys):
    def run_cli(*args):
        assert (
            cli.main(
                [*args, "--data", inputs.folder, "--workspace", workspace.folder.path]
            )
            == 0
        )
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    inputs = write_game_inputs(spark, tmp_path, [payment(3, "09-01")])
    (tmp_path / "list.csv").write_text("#account_id\n1\n99\n")
    (tmp_path / "ledger.json").write_text('{"2": "2020-10-30"}')
    table_args = [
        "--table",
        f"score_requests={tmp_path}/list.csv",
        "--table",
        f"cooldown_ledger={tmp_path}/ledger.json",
    ]
    status = run_cli(
        "predict", "--model", "supplied", "--event-name", "welcome", *table_args
    )
    assert (status["rows"], status["detail"]) == (1, "1 of 2 accounts had no pick")
    assert collect_sorted_rows(workspace.reports.read().select("event_name")) == [
        ("welcome",)
    ]
    assert collect_sorted_rows(
        spark.read.text(run_cli("export", "ledger")["location"])
    ) == [('{"1":"","2":"2020-10-30"}',)]
    assert (
        run_cli("query", "payer_register")["rows"]
        == run_cli("backfill", "payers")["rows"]
        == 1
    )


def test_cli_streams_ingested_exports_incrementally(spark, tmp_path, workspace, capsys):
    def run_cli(*args):
        assert (
            cli.main([*args, "--data", inputs.folder, "--workspace", workspace_dir])
            == 0
        )
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    inputs = write_game_inputs(spark, tmp_path, [])
    workspace_dir = workspace.folder.path
    for batch_name in ("monday", "tuesday"):
        write_exports(inputs["game_events"], str(tmp_path / "inbox" / batch_name))
        run_cli("ingest", "--exports", str(tmp_path / "inbox"))
        assert (
            run_cli(
                "stream",
                "matrix",
                "--table",
                f"game_events={workspace_dir}/ingest/events",
            )["rows"]
            == 3
        )
    export_path = run_cli(
        "export", "wide", "--matrix", f"{workspace_dir}/live/matrix/matrix"
    )["location"]
    assert collect_sorted_rows(read_wide_cells(spark, export_path)) == [
        (account_id, "shop_seen", 2) for account_id in (1, 2, 3)
    ]
