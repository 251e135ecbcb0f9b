"""Expressions over the columns of a report: `entity`, `code`, `year` and `reported_deaths`."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollcast.schemas import MAX_CODE_LENGTH, MAX_ENTITY_LENGTH

# Placeholders for a missing code, written by producers that cannot represent null strings.
MISSING_CODE_VALUES = ("NaN", '"NaN"')

ValidationRules = Mapping[str, Column]


def normalize_code() -> Column:
    """Return the area code with missing-value placeholders replaced by null."""
    return F.when(~F.col("code").isin(*MISSING_CODE_VALUES), F.col("code"))


def decade() -> Column:
    """Round the year down to the start of its decade; for example, -5 becomes -10."""
    return F.col("year").cast("bigint") - F.pmod("year", F.lit(10))


def is_complete() -> Column:
    """Check whether the entity, year and death count are all non-null."""
    return F.isnotnull("entity") & F.isnotnull("year") & F.isnotnull("reported_deaths")


def completeness_rules() -> ValidationRules:
    """Return the null checks for required report fields, as conditions that are true on violation."""
    return {
        "no_entity": F.isnull("entity"),
        "no_year": F.isnull("year"),
        "no_deaths": F.isnull("reported_deaths"),
    }


def result_table_rules(code_required: bool = False) -> ValidationRules:
    """Return the result table's constraints, as conditions that are true on violation.

    Set `code_required` for tables that also require a non-null code, such as those with the legacy schema.
    """
    return {
        "entity_null": F.isnull("entity"),
        **({"code_null": F.isnull("code")} if code_required else {}),
        "year_null": F.isnull("year"),
        "deaths_null": F.isnull("reported_deaths"),
        "entity_too_long": F.length("entity") > MAX_ENTITY_LENGTH,
        "code_too_long": F.length("code") > MAX_CODE_LENGTH,
    }


def first_violated_rule(rules: ValidationRules) -> Column:
    """Return the name of the first rule the row violates, or null if the row is valid."""
    return F.coalesce(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
