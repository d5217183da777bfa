"""Test the physical plan properties that the jobs rely on to scale."""

import re
from datetime import timedelta

import pytest

from giftloom.models.store import get_factor_tables
from giftloom.operators import (
    affinity,
    cycles,
    event_log,
    matrix,
    offers,
    outcomes,
    purchases,
    scoring,
)
from giftloom.operators.sheets import clean_gift_map
from giftloom.plans import candidates
from giftloom.plans.purchases import read_catalogue, load_purchase_matrix, rated_matrix
from giftloom.queries.evaluation import popularity_precision
from giftloom.runtime import MAX_BROADCAST_KEYS, broadcast_if_small, prefilter
from giftloom.sources import schemas
from giftloom.sources.inputs import Inputs
from tests.support import (
    AS_OF,
    at,
    login,
    payment,
    purchase,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def picks_of(inputs):
    return scoring.select_allowed_picks(
        get_factor_tables(inputs).newest(),
        load_purchase_matrix(inputs),
        read_catalogue(inputs),
    )


UNBOUNDED_RESULTS = {
    "ratings": rated_matrix,
    "sparse": lambda inputs: matrix.to_sparse(rated_matrix(inputs)).entries,
    "ranking": lambda inputs: purchases.rank_items(
        purchases.parse_purchases(inputs["game_events"]), read_catalogue(inputs)
    ),
    "affinity": lambda inputs: affinity.count_item_cooccurrences(
        load_purchase_matrix(inputs)
    ),
    "picks": picks_of,
    "offers": lambda inputs: offers.build_offers(
        picks_of(inputs), read_catalogue(inputs), clean_gift_map(inputs["gift_map"])
    ),
    "replay": lambda inputs: cycles.simulate_daily_offers(
        inputs["game_events"],
        inputs["players"],
        inputs["score_requests"],
        AS_OF - timedelta(days=9),
        AS_OF,
    ),
    "audit": lambda inputs: outcomes.find_rule_violations(
        inputs["offer_log"], inputs["game_events"], inputs["players"]
    ),
    "quality": lambda inputs: event_log.partition_quality(inputs["game_events"]),
}


@pytest.mark.parametrize("name", UNBOUNDED_RESULTS)
def test_plan_avoids_cross_joins_single_partitions_and_row_udfs(small, plan_of, name):
    plan = plan_of(UNBOUNDED_RESULTS[name](small))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )


def test_purchase_matrix_uses_pushdown_partial_aggregation_and_one_shuffle(
    small, plan_of, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(load_purchase_matrix(small))
    assert "EqualTo(diamond_consume_amount,0)" in plan and "event_time" not in plan
    assert "partial_sum" in plan
    assert len(re.findall(r"Arguments: hashpartitioning", plan)) == 1


def test_scoring_does_not_materialize_account_item_pairs(small, plan_of):
    plan = plan_of(picks_of(small))
    assert "MapInArrow" in plan and "Window" not in plan


def test_popularity_avoids_python_udfs_and_cross_joins(spark, small, plan_of):
    assert not re.findall(
        "Arrow|Python|Cartesian|NestedLoop",
        plan_of(popularity_precision(spark, small.folder)),
    )


def test_only_small_tables_are_broadcast(spark, plan_of, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting(MAX_BROADCAST_KEYS, 10)
    df = spark.range(100)
    assert "BroadcastHashJoin" in plan_of(
        df.join(broadcast_if_small(spark.range(10), max_rows=10), "id")
    )
    assert "Broadcast" not in plan_of(
        df.join(broadcast_if_small(spark.range(11), max_rows=10), "id")
    )
    assert (
        prefilter(df, spark.range(10)).count(),
        prefilter(df, spark.range(11)).count(),
    ) == (10, 100)


def test_candidate_job_prunes_unused_partitions(spark, tmp_path, workspace):
    events = [
        login(1, "11-01 09:00", filed="09-01"),
        login(2, "11-01 09:00"),
        payment(2, "09-01"),
        purchase(1, ""),
    ]
    tables = write_tables(
        spark,
        tmp_path,
        game_events=events,
        players=[(1, at("01-01")), (2, at("01-01"))],
    )
    tables["game_events"].write.partitionBy(schemas.EVENT_PARTITIONS).parquet(
        str(tmp_path / "log")
    )
    # Deliberately corrupt this file so the job fails if its partition is not pruned.
    (file,) = tmp_path.glob("log/*/part_event=diamond_consume/*.parquet")
    file.write_text("not a Parquet file")
    inputs = Inputs(spark, tables.folder, {"game_events": str(tmp_path / "log")})
    assert candidates.build_candidates(inputs, workspace, AS_OF).succeeded
    assert collect_sorted_rows(
        candidates.read_candidates(workspace, AS_OF).select("account_id")
    ) == [(1,)]
