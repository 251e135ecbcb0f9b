"""Schemas for death reports at each pipeline stage: file, message, observation and stored prediction.

An *entity* is a country, region or district. A report records an entity's death count for one year.
All timestamps are timezone-naive and represent UTC.
"""

# Report field names used in CSV headers and JSON messages.
ENTITY_FIELD = "Entity"
CODE_FIELD = "Code"
YEAR_FIELD = "Year"
DEATHS_FIELD = "Reported cholera deaths"
TIMESTAMP_FIELD = "timestamp"
MESSAGE_FIELDS = (ENTITY_FIELD, CODE_FIELD, YEAR_FIELD, DEATHS_FIELD, TIMESTAMP_FIELD)

# Maps each table column to its source report field.
COLUMN_TO_FIELD = {
    "entity": ENTITY_FIELD,
    "code": CODE_FIELD,
    "year": YEAR_FIELD,
    "reported_deaths": DEATHS_FIELD,
}

REPORT_COLUMNS = tuple(COLUMN_TO_FIELD)
REPORT_KEY = ("entity", "year")
METRIC_COLUMNS = ("model_rmse", "model_r2")

# Maximum lengths of the result table's string columns, in code points.
MAX_ENTITY_LENGTH = 100
MAX_CODE_LENGTH = 10

REPORT_SCHEMA = "entity string, code string, year int, reported_deaths int"
SCORED_REPORT_SCHEMA = (
    f"{REPORT_SCHEMA}, predicted_deaths double, model_rmse double, model_r2 double"
)

UPLOADS_SCHEMA = (
    "upload_id bigint, uploaded_at timestamp_ntz, file_name string, content string"
)
TOPIC_MESSAGES_SCHEMA = "message_id bigint, partition_no int, partition_offset bigint, appended_at timestamp_ntz, payload binary"
OBSERVATIONS_SCHEMA = (
    f"obs_id bigint, batch_id bigint, {REPORT_SCHEMA}, sent_at timestamp_ntz"
)
STORED_PREDICTIONS_SCHEMA = (
    f"id bigint, {SCORED_REPORT_SCHEMA}, created_at timestamp_ntz"
)
LEGACY_PREDICTIONS_SCHEMA = (
    f"id bigint, {REPORT_SCHEMA}, predicted_deaths double, created_at timestamp_ntz"
)
SELECTIONS_SCHEMA = "selection_id bigint, entities array<string>, year_from int, year_to int, min_deaths int"

REJECTED_MESSAGES_SCHEMA = f"{TOPIC_MESSAGES_SCHEMA}, reason string"
REJECTED_MESSAGES_WITH_HEADERS_SCHEMA = (
    f"{REJECTED_MESSAGES_SCHEMA}, headers map<string, string>"
)
REJECTED_OBSERVATIONS_SCHEMA = f"{OBSERVATIONS_SCHEMA}, reason string"
