"""Compare each query that has a SQL equivalent against its reference SQL, run in DuckDB."""

import pytest

from giftloom.queries import (
    audience,
    audience_sql,
    evaluation,
    evaluation_sql,
    files,
    files_sql,
    offers,
    offers_sql,
    outcomes,
    outcomes_sql,
    purchases,
    purchases_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    audience.active_players: audience_sql.ACTIVE_PLAYERS,
    audience.build_candidates: audience_sql.CANDIDATES,
    audience.daily_audience: audience_sql.DAILY_AUDIENCE,
    audience.ledger_reconcile: audience_sql.RECONCILED_LEDGER,
    audience.ledger_refresh: audience_sql.REFRESHED_LEDGER,
    audience.ledger_upsert: audience_sql.UPSERTED_LEDGER,
    audience.payer_register: audience_sql.PAYERS,
    audience.unclaimed_entries: audience_sql.UNCLAIMED_ENTRIES,
    evaluation.backtest_precision: evaluation_sql.PRECISION_BY_VERSION,
    evaluation.best_trials: evaluation_sql.BEST_TRIALS,
    evaluation.item_exposure: evaluation_sql.ITEM_EXPOSURE,
    evaluation.model_coverage: evaluation_sql.COVERAGE,
    evaluation.model_objective: evaluation_sql.OBJECTIVE_BY_VERSION,
    evaluation.popularity_precision: evaluation_sql.POPULARITY_PRECISION,
    evaluation.precision_by_tier: evaluation_sql.PRECISION_BY_TIER,
    evaluation.version_pick_changes: evaluation_sql.PICK_CHANGES,
    files.event_log_quality: files_sql.PARTITION_QUALITY,
    files.export_indexed_ratings: files_sql.INDEXED_RATINGS,
    files.export_wide_matrix: files_sql.WIDE_MATRIX,
    files.import_ledger_files: files_sql.IMPORTED_LEDGER,
    files.import_wide_matrix: purchases_sql.RATED_MATRIX,
    files.ingest_event_exports: files_sql.PARTITION_TOTALS,
    files.load_catalogue: purchases_sql.CATALOGUE,
    files.load_gift_map: files_sql.GIFT_MAP,
    files.promote_latest_version: files_sql.PROMOTED_VERSIONS,
    files.publish_reports: files_sql.REPORTED_OFFERS,
    offers.daily_offer_run: offers_sql.LEDGER_AFTER_DAILY_RUN,
    offers.daily_run_restart: offers_sql.TWO_DAY_OFFERS,
    offers.eligibility_reasons: offers_sql.ELIGIBILITY_OUTCOMES,
    offers.gift_labels: offers_sql.GIFT_LABELS,
    offers.gift_map_gaps: offers_sql.REQUIRED_LABELS,
    offers.job_statuses: offers_sql.DAILY_JOB_STATUSES,
    offers.popular_fallback: offers_sql.POPULAR_FALLBACK,
    offers.replay_daily_runs: offers_sql.REPLAYED_OFFERS,
    offers.score_tiers: offers_sql.SCORE_TIERS,
    offers.top3_allowed: offers_sql.PICKS,
    offers.top50_unseen: offers_sql.SHORTLISTS,
    outcomes.ab_test_result: outcomes_sql.EXPERIMENT_RESULT,
    outcomes.first_payment_cohorts: outcomes_sql.FIRST_PAYMENTS,
    outcomes.gift_conversion: outcomes_sql.CONVERSION_BY_GIFT,
    outcomes.offer_claims: outcomes_sql.CLAIMS,
    outcomes.offer_funnel: outcomes_sql.FUNNEL,
    outcomes.offer_rule_audit: outcomes_sql.RULE_VIOLATIONS,
    outcomes.offered_class_uptake: outcomes_sql.CLASS_UPTAKE,
    purchases.catalogue_coverage: purchases_sql.LISTED_SHARE,
    purchases.co_purchased_items: purchases_sql.SIMILAR_ITEMS,
    purchases.draft_catalogue_update: purchases_sql.PROPOSED_CLASSES,
    purchases.interaction_matrix: purchases_sql.MATRIX,
    purchases.item_purchase_ranking: purchases_sql.ITEM_RANKING,
    purchases.merge_matrix_increments: purchases_sql.DATED_MATRIX,
    purchases.parse_purchases: purchases_sql.PARSED_PURCHASES,
    purchases.ratings_without_excluded: purchases_sql.RATINGS_WITHOUT_EXCLUDED,
    purchases.rejected_purchases: purchases_sql.REJECTED_PURCHASES,
    purchases.requested_players_matrix: purchases_sql.REQUESTED_MATRIX,
    purchases.scaled_ratings: purchases_sql.RATINGS,
    streams.stream_candidates: audience_sql.CANDIDATES,
    streams.stream_event_landing: streams_sql.LANDED_EVENTS,
    streams.stream_interaction_matrix: purchases_sql.MATRIX,
    streams.stream_ledger: audience_sql.REFRESHED_LEDGER,
    streams.stream_offer_payments: outcomes_sql.OFFER_PAYMENTS,
    streams.stream_offer_triggers: streams_sql.OFFERS_AT_LOGIN,
    streams.stream_payers: audience_sql.PAYERS,
    streams.stream_rolling_active: streams_sql.ROLLING_ACTIVE,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql_on_edge_case_data(spark, awkward, query):
    expected = run_sql(SQL_BY_QUERY[query], awkward.folder)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, awkward.folder), expected)


@pytest.mark.parametrize(
    "query",
    [query for query in SQL_BY_QUERY if query.__module__ == streams.__name__],
    ids=lambda query: query.__name__,
)
def test_streaming_query_matches_sql_with_out_of_order_events(
    spark, awkward, scattered, query
):
    assert_same_rows(
        query(spark, scattered.folder), run_sql(SQL_BY_QUERY[query], awkward.folder)
    )
