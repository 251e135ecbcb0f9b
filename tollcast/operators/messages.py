"""Serialize and deserialize report messages. All functions support both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollcast.functions import payloads
from tollcast.functions.planning import with_pushdown_barrier
from tollcast.functions.reports import first_violated_rule, result_table_rules
from tollcast.schemas import (
    CODE_FIELD,
    DEATHS_FIELD,
    ENTITY_FIELD,
    MESSAGE_FIELDS,
    TIMESTAMP_FIELD,
    YEAR_FIELD,
)


def encode(
    reports: DataFrame, sent_at: Column, trace_columns: Sequence[str]
) -> DataFrame:
    """Encode each report as a message. `trace_columns` are sent as headers, outside the payload."""
    headers = F.create_map(
        *(
            part
            for name in trace_columns
            for part in (F.lit(name), F.col(name).cast("string"))
        )
    )
    return reports.select(
        payloads.encode_report(sent_at).alias("payload"), headers.alias("headers")
    )


def decode(messages: DataFrame) -> DataFrame:
    """Add `malformed`, the four report columns and the producer timestamp `stamp`. Never fails on a bad payload.

    All decoded fields of a malformed message are null. In other messages, a quoted, fractional or out-of-range
    number nulls only that field.
    """
    temp_columns = ("_text", "_typed", "_untyped", "_written", "_report")
    text, typed, untyped, raw_fields, report = map(F.col, temp_columns)
    raw_fields_expr = payloads.parse_any_fields(
        payloads.wrap_in_envelope(payloads.mark_strings(text))
    )

    def parse_int_field(field: str) -> Column:
        return F.coalesce(
            payloads.to_exact_int(report[field]),
            payloads.parse_exact_int_field(raw_fields, field),
        )

    is_object = payloads.is_valid_payload(typed) | payloads.is_valid_payload(untyped)
    return (
        messages.withColumn("_text", payloads.decode_utf8(F.col("payload")))
        .withColumn(
            "_written",
            with_pushdown_barrier(
                F.when(payloads.may_contain_extreme_number(text), raw_fields_expr)
            ),
        )
        .withColumn("_text", payloads.wrap_in_envelope(text))
        .withColumn("_typed", payloads.parse_report(text))
        # Type mismatches and syntax errors both fail the typed parse. An untyped parse distinguishes them.
        .withColumn(
            "_untyped",
            F.when(~payloads.is_valid_payload(typed), payloads.parse_any_fields(text)),
        )
        .withColumn(
            "_report",
            with_pushdown_barrier(
                F.when(is_object, payloads.get_payload_fields(typed))
            ),
        )
        .withColumns(
            {
                "malformed": report.isNull(),
                "entity": report[ENTITY_FIELD],
                "code": report[CODE_FIELD],
                "year": parse_int_field(YEAR_FIELD),
                "reported_deaths": parse_int_field(DEATHS_FIELD),
                "stamp": report[TIMESTAMP_FIELD],
            }
        )
        .drop(*temp_columns)
    )


def validate_messages(messages: DataFrame, code_required: bool = False) -> DataFrame:
    """Decode messages and add the first `reason` the result table would reject each report, or null if valid."""
    rules = result_table_rules(code_required)
    reason = first_violated_rule(
        {
            "malformed": F.col("malformed"),
            "no_entity": rules["entity_null"],
            "bad_year": rules["year_null"],
            "bad_deaths": rules["deaths_null"],
            "too_long": rules["entity_too_long"] | rules["code_too_long"],
            "no_code": rules.get("code_null", F.lit(False)),
        }
    )
    return decode(messages).withColumn("reason", reason)


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Count messages by day, top-level field and value type, including fields that are not in the schema."""
    body = F.col("body")
    return (
        messages.withColumn(
            "body", payloads.mark_strings(payloads.decode_utf8(F.col("payload")))
        )
        .withColumn(
            "body",
            payloads.parse_any_fields(payloads.wrap_in_envelope(body, nan_as='"nan"')),
        )
        .select(
            F.col("appended_at").cast("date").alias("appended_date"),
            F.inline(payloads.infer_field_types(body)),
        )
        .groupBy("appended_date", "field_name", "kind")
        .agg(F.count("*").alias("message_count"))
        .withColumn("in_schema", F.col("field_name").isin(*MESSAGE_FIELDS))
    )
