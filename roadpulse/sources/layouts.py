"""Schemas, keys and partitioning of the warehouse tables."""

from dataclasses import replace

from roadpulse.functions.models import FRAME_SCHEMA
from roadpulse.sources.datasets import SCHEMAS
from roadpulse.sources.tables import TableLayout

_TOTALS_SCHEMA = "speed_sum long, vehicle_count long"
_EXAMPLE_SCHEMA = (
    "target_id string, label_ts timestamp, label int, features array<double>"
)
_MONITOR_MINUTE_KEY = ("monitor_id", "minute_ts")
_TARGET_LABEL_KEY = ("target_id", "label_ts")
_TARGET_RUN_KEY = ("target_id", "as_of")
# File-based topics generate random IDs, which are unique only in combination with the timestamp.
_MESSAGE_KEY = ("message_id", "received_at")
# Identifies the micro-batch that last updated a row.
_BATCH_SCHEMA = "stream_id string, batch_id long"

# Speeds

MESSAGES = TableLayout(
    "messages",
    SCHEMAS["speed_messages"],
    _MESSAGE_KEY,
    "received_at",
    hourly=True,
    read_live=False,
)
READINGS = TableLayout(
    "readings",
    f"{SCHEMAS['speed_readings']}, identity binary",
    ("ts", "identity"),
    "ts",
    hourly=True,
)
SERIES = TableLayout(
    "series",
    f"monitor_id string, minute_ts timestamp, window_end timestamp, {_TOTALS_SCHEMA}",
    _MONITOR_MINUTE_KEY,
    "minute_ts",
    hourly=True,
    notes=_BATCH_SCHEMA,
)
HOURLY_ARCHIVE = TableLayout(
    "hourly_archive",
    f"monitor_id string, hour_start timestamp, {_TOTALS_SCHEMA}, n_cells long, n_jammed long",
    ("monitor_id", "hour_start"),
    "hour_start",
    notes="last_added long",
)
PACKED_STORE = TableLayout(
    "packed_store",
    f"{SCHEMAS['packed_cells']}, origin string, minute_ts timestamp",
    ("hash_key", "hash_field"),
    "minute_ts",
    hourly=True,
    notes=f"window_end timestamp, {_TOTALS_SCHEMA}, {_BATCH_SCHEMA}",
)
SLIDING_WINDOWS = TableLayout(
    "sliding_windows",
    f"monitor_id string, window_start timestamp, window_end timestamp, {_TOTALS_SCHEMA}, "
    "mean_speed double",
    ("monitor_id", "window_start"),
    "window_start",
    hourly=True,
    notes=_BATCH_SCHEMA,
)
SENT_MINUTES = TableLayout(
    "sent_minutes",
    f"monitor_id string, minute_ts timestamp, {_TOTALS_SCHEMA}, mean_speed double",
    _MONITOR_MINUTE_KEY,
    "minute_ts",
    hourly=True,
    notes=_BATCH_SCHEMA,
)
RECEIVED_MINUTES = replace(SENT_MINUTES, name="received_minutes")
UPLOADED_WINDOWS = TableLayout(
    "uploaded_windows",
    SCHEMAS["window_totals"],
    ("monitor_id", "window_end", "write_seq"),
    "window_end",
    hourly=True,
)
DISPLACED_CELLS = replace(SERIES, name="displaced_cells", notes="")
CLOCK_ERRORS = TableLayout(
    "clock_errors",
    "monitor_id string, n_messages long, skew_seconds double, n_off_before long, "
    "n_off_after long, n_recovered long",
    ("monitor_id",),
)
CORRECTED_READINGS = TableLayout(
    "corrected_readings",
    f"message_id long, received_at timestamp, {SCHEMAS['speed_readings']}",
    _MESSAGE_KEY,
    "received_at",
    hourly=True,
)
LATEST_SPEEDS = TableLayout(
    "latest_speeds",
    "monitor_id string, last_message_id long, last_received_at timestamp, last_speed int, "
    "n_messages long, mean_speed double",
    ("monitor_id",),
)

# Alerts

JAM_ALERTS = TableLayout(
    "jam_alerts",
    "monitor_id string, minute_ts timestamp, alert string, mean_speed double",
    _MONITOR_MINUTE_KEY,
    "minute_ts",
    hourly=True,
)
JAM_STATES = TableLayout(
    "jam_states",
    "monitor_id string, jammed boolean, open_minute timestamp, start timestamp, "
    f"jammed_at_start boolean, {_BATCH_SCHEMA}",
    ("monitor_id",),
)
QUIET_SPANS = TableLayout(
    "quiet_spans",
    "monitor_id string, silent_from timestamp, resumed_at timestamp",
    ("monitor_id", "resumed_at"),
    "resumed_at",
    hourly=True,
)
SILENCES = replace(
    QUIET_SPANS, name="silences", schema=f"{QUIET_SPANS.schema}, silent_seconds double"
)

# Quarantined records

INVALID_READINGS = TableLayout(
    "invalid_readings",
    f"{SCHEMAS['speed_readings']}, reason string, n_copies long",
    ("monitor_id", "ts", "speed"),
)
INVALID_MESSAGES = TableLayout(
    "invalid_messages",
    "message_id long, received_at timestamp, payload string, reason string",
    _MESSAGE_KEY,
    "received_at",
)
UNTIMELY_MESSAGES = TableLayout(
    "untimely_messages", SCHEMAS["speed_messages"], _MESSAGE_KEY, "received_at"
)
UNCORRECTED_MESSAGES = replace(UNTIMELY_MESSAGES, name="uncorrected_messages")
MALFORMED_CELLS = TableLayout(
    "malformed_cells",
    f"{SCHEMAS['packed_cells']}, reason string, n_copies long",
    ("hash_key", "hash_field", "hash_value"),
)
UNUSABLE_UPLOADS = TableLayout(
    "unusable_uploads", f"{SCHEMAS['window_totals']}, reason string", ("write_seq",)
)

# Training

EXAMPLES = TableLayout(
    "examples",
    f"{_EXAMPLE_SCHEMA}, n_missing int",
    _TARGET_LABEL_KEY,
    "label_ts",
    hourly=True,
)
RUN_EXAMPLES = TableLayout(
    "run_examples",
    f"as_of timestamp, {_EXAMPLE_SCHEMA}, side string",
    ("as_of", *_TARGET_LABEL_KEY),
    "as_of",
    hourly=True,
)
SKIPPED_TARGETS = TableLayout(
    "skipped_targets",
    "target_id string, as_of timestamp, reason string",
    _TARGET_RUN_KEY,
    "as_of",
)
EVALUATIONS = TableLayout(
    "evaluations",
    "target_id string, as_of timestamp, n_train long, n_test long, accuracy double, "
    "accepted boolean, weights array<array<double>>",
    _TARGET_RUN_KEY,
    "as_of",
)
MODELS = TableLayout(
    "models",
    f"{SCHEMAS['saved_models']}, fit_intercept boolean, penalty double, frame {FRAME_SCHEMA}",
    ("model_path",),
    "as_of",
)
CANDIDATE_MODELS = replace(MODELS, name="candidate_models")
POOLED_MODELS = TableLayout(
    "pooled_models",
    "as_of timestamp, n_train long, n_test long, weights array<array<double>>, "
    "train_loss double, accuracy double",
    ("as_of",),
    "as_of",
)
REGISTRY = TableLayout(
    "registry", f"{SCHEMAS['model_registry']}, eval_id long", ("entry_id",)
)
SPEED_MODELS = TableLayout(
    "speed_models",
    "target_id string, as_of timestamp, input_ids array<string>, weights array<double>, "
    "intercept double",
    _TARGET_RUN_KEY,
    "as_of",
)

# Serving

FORECASTS = TableLayout(
    "forecasts",
    "target_id string, forecast_ts timestamp, model_path string, predicted_class int, "
    "congested boolean, n_missing int",
    ("target_id", "forecast_ts"),
    "forecast_ts",
    hourly=True,
)
FALLBACK_FORECASTS = TableLayout(
    "fallback_forecasts",
    "target_id string, forecast_ts timestamp, source string, predicted_class int, "
    "congested boolean",
    ("target_id", "forecast_ts"),
    "forecast_ts",
    hourly=True,
)
UNSERVED_TARGETS = TableLayout(
    "unserved_targets",
    "target_id string, model_path string, reason string",
    ("target_id",),
)
MODEL_METRICS = TableLayout(
    "model_metrics",
    "measured_at timestamp, target_id string, model_path string, n_scored long, n_correct long, "
    "accuracy double, needs_retraining boolean",
    ("measured_at", "target_id"),
    "measured_at",
)
LIVE_ACCURACY = TableLayout(
    "live_accuracy",
    "target_id string, period_start timestamp, n_scored long, n_correct long, accuracy double, "
    "degraded boolean",
    ("target_id", "period_start"),
    "period_start",
    hourly=True,
)

LAYOUTS_BY_NAME = {
    value.name: value
    for value in list(globals().values())
    if isinstance(value, TableLayout)
}
