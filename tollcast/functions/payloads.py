"""Column expressions for serializing and parsing JSON message payloads.

`from_json` ignores everything after the first value, so it cannot detect malformed trailing content.
Each payload is therefore wrapped in an *envelope*: a two-item array holding the payload and an end marker.
The payload is a valid JSON object only if the parser reaches the end marker.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollcast.schemas import (
    CODE_FIELD,
    DEATHS_FIELD,
    ENTITY_FIELD,
    COLUMN_TO_FIELD,
    TIMESTAMP_FIELD,
    YEAR_FIELD,
)

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_UNQUOTED_NAN_PATTERN = rf'\G((?:"{_STRING_BODY_PATTERN}"|[^"N]++)*+)NaN'
_STRING_MARKER = "'"

# An *extreme* number has more digits, or a larger exponent, than a double is guaranteed to represent.
_EXTREME_DIGITS_PATTERN = r"\d(?:[.\d]{14}|[eE][-+]?\d{3})"
_EXTREME_NUMBER_PATTERN = rf"(?=[-.\d]*?{_EXTREME_DIGITS_PATTERN})-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+(?=\s*[,\]}}])"
_UNQUOTED_EXTREME_NUMBER_PATTERN = rf'\G((?:"{_STRING_BODY_PATTERN}"|[^-"\d]++|(?!{_EXTREME_NUMBER_PATTERN})[-\d][-+.\deE]*+)*+)({_EXTREME_NUMBER_PATTERN})'

# Randomized so that a payload cannot pass validation by injecting its own end marker.
_END_MARKER = secrets.token_hex(8)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

_REPORT_PAYLOAD_SCHEMA = (
    f"struct<`{ENTITY_FIELD}` string, `{CODE_FIELD}` string, `{YEAR_FIELD}` double, "
    f"`{DEATHS_FIELD}` double, `{TIMESTAMP_FIELD}` string>"
)
_GENERIC_PAYLOAD_SCHEMA = "map<string, string>"


def encode_report(sent_at: Column) -> Column:
    """Serialize the report columns and send time as UTF-8 JSON, omitting null fields."""
    fields = [F.col(column).alias(field) for column, field in COLUMN_TO_FIELD.items()]
    report = F.struct(*fields, sent_at.alias(TIMESTAMP_FIELD))
    return F.to_json(
        report, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    ).cast("binary")


def decode_utf8(payload: Column) -> Column:
    """Decode the payload to a string, or return null if it is not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string with a marker to distinguish `"5"` from `5` after both are parsed as strings."""
    return F.regexp_replace(
        text, f'"({_STRING_BODY_PATTERN}"?)', f'"{_STRING_MARKER}$1'
    )


def may_contain_extreme_number(text: Column) -> Column:
    """Run a cheap pre-check for extreme numbers that rules out nearly all payloads."""
    return text.rlike(_EXTREME_DIGITS_PATTERN)


def wrap_in_envelope(text: Column, nan_as: str = "null") -> Column:
    """Normalize the JSON text and wrap it in an envelope.

    Unquoted NaN, which producers write for missing values, is replaced with `nan_as`. Extreme numbers are quoted
    so that the parser neither rounds nor rejects them.
    """
    text = F.when(
        text.contains("NaN"),
        F.regexp_replace(text, _UNQUOTED_NAN_PATTERN, f"$1{nan_as}"),
    ).otherwise(text)
    normalized = F.when(
        may_contain_extreme_number(text),
        F.regexp_replace(text, _UNQUOTED_EXTREME_NUMBER_PATTERN, '$1"$2"'),
    ).otherwise(text)
    return F.concat(
        F.lit('{"items":['),
        normalized,
        F.lit(f',{{"{TIMESTAMP_FIELD}":"{_END_MARKER}"}}]}}'),
    )


def parse_report(envelope: Column) -> Column:
    """Parse an envelope using the report payload schema."""
    return _parse_envelope(envelope, _REPORT_PAYLOAD_SCHEMA)


def parse_any_fields(envelope: Column) -> Column:
    """Parse an envelope, reading the payload as a map of arbitrary keys to string values."""
    return _parse_envelope(envelope, _GENERIC_PAYLOAD_SCHEMA)


def is_valid_payload(parsed: Column) -> Column:
    """Check whether the payload is exactly one complete JSON object whose value types match the schema."""
    return parsed["error"].isNull() & (
        F.get(parsed["items"], 1)[TIMESTAMP_FIELD] == _END_MARKER
    )


def get_payload_fields(parsed: Column) -> Column:
    """Return the payload object, which may be only partially parsed."""
    return F.get(parsed["items"], 0)


def to_exact_int(value: Column) -> Column:
    """Cast a double to a 32-bit integer, or return null if it has a fractional part or overflows."""
    return F.when(value == F.rint(value), value.try_cast("int"))


def parse_exact_int_field(parsed: Column, field: str) -> Column:
    """Apply `to_exact_int` to a field, validating its original digits. Requires text processed by `mark_strings`."""
    raw_value = F.try_element_at(
        get_payload_fields(parsed), F.lit(_STRING_MARKER + field)
    )
    digits = F.btrim(F.regexp_replace(raw_value, "[-.]|[eE].*", ""), F.lit("0"))
    value = raw_value.try_cast("double")
    # A 32-bit integer has at most ten significant digits, which a double preserves unless it underflows.
    return F.when(
        (F.length(digits) <= 10) & ((digits == "") | (value != 0)), to_exact_int(value)
    )


def infer_field_types(parsed: Column) -> Column:
    """Return the distinct (`field_name`, `kind`) pairs from `parse_any_fields`, or null for a malformed payload.

    The text must have been processed by `mark_strings`, then wrapped in an envelope with NaN as the string "nan".
    """

    def describe_field(entry: Column) -> Column:
        name = F.substr(entry["key"], F.lit(len(_STRING_MARKER) + 1))
        return F.struct(name.alias("field_name"), _kind(entry["value"]).alias("kind"))

    return F.when(
        is_valid_payload(parsed),
        F.array_distinct(
            F.transform(F.map_entries(get_payload_fields(parsed)), describe_field)
        ),
    )


def _kind(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value == "nan", "nan")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("decimal")
    )


def _parse_envelope(envelope: Column, payload_schema: str) -> Column:
    return F.from_json(
        envelope, f"items array<{payload_schema}>, error string", _STRICT_JSON_OPTIONS
    )
