"""Explicit schemas. Schema inference is never used, so IDs stay numeric and pack codes stay strings."""

GAME_EVENTS = (
    "account_id bigint, event_time timestamp_ntz, part_date date, part_event string, "
    "reason string, item_gain string, diamond_consume_amount bigint"
)
EVENT_PARTITIONS = ("part_date", "part_event")
PLAYERS = "account_id bigint, register_time timestamp_ntz"
ITEM_CATALOGUE = "line_no bigint, item string, fine_class string"
GIFT_MAP = "line_no bigint, label string, gifts_id string"
LEDGER = "account_id bigint, claimed_date date"
LEDGER_FILES = "file_id bigint, saved_time timestamp_ntz, body string"
ACCOUNTS = "account_id bigint"
PLAYER_FACTORS = (
    "account_id bigint, model_version bigint, features array<double>, bias double"
)
ITEM_FACTORS = "item string, model_version bigint, features array<double>, bias double"
OFFER_LOG = (
    "account_id bigint, report_time timestamp_ntz, gifts_id array<string>, "
    "avg_scores double, pred_proba string, ab_group string"
)
MODEL_VERSIONS = "run_id bigint, model_name string, version_text string, stage string, created_time timestamp_ntz"
PARAMETERS = "factors int, regularization double, learning_rate double, iterations int"
TUNING_TRIALS = f"run_id bigint, trial_no int, {PARAMETERS}, precision_at_3 double"

MATRIX = "account_id bigint, item string, cnt bigint"
STORED_LEDGER = f"{LEDGER}, status string"
QUARANTINE = "account_id bigint, event_time timestamp_ntz, reason string, entry_no int, entry string, cause string"

INPUT_TABLES = {
    "game_events": GAME_EVENTS,
    "players": PLAYERS,
    "item_catalogue": ITEM_CATALOGUE,
    "gift_map": GIFT_MAP,
    "cooldown_ledger": LEDGER,
    "ledger_files": LEDGER_FILES,
    "score_requests": ACCOUNTS,
    "player_factors": PLAYER_FACTORS,
    "item_factors": ITEM_FACTORS,
    "offer_log": OFFER_LOG,
    "model_versions": MODEL_VERSIONS,
    "tuning_trials": TUNING_TRIALS,
}
