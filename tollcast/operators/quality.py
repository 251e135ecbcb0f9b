"""Data quality checks on ingested reports and on the scoring job's output."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollcast.functions.accuracy import absolute_error, is_finite
from tollcast.functions.reports import (
    first_violated_rule,
    is_complete,
    result_table_rules,
)
from tollcast.functions.splits import is_train_by_key
from tollcast.operators.ordering import compute_exact_median, get_latest_records
from tollcast.operators.reports import WRITE_ORDER, get_latest_counts
from tollcast.schemas import REPORT_KEY
from tollcast.session import materialize


def count_constraint_violations(observations: DataFrame) -> DataFrame:
    """Count the rows and batches that violate each strict result table constraint, plus an overall 'any' rule."""
    rules = result_table_rules(code_required=True)
    rules = {**rules, "any": first_violated_rule(rules).isNotNull()}
    batch_violations = (
        observations.where(rules["any"])
        .groupBy("batch_id")
        .agg(
            *(
                F.count_if(is_violated).alias(name)
                for name, is_violated in rules.items()
            )
        )
    )
    rule_summaries = [
        F.struct(
            F.lit(name).alias("rule"),
            F.coalesce(F.sum(name), F.lit(0)).alias("row_count"),
            F.count_if(F.col(name) > 0).alias("batch_count"),
        )
        for name in rules
    ]
    return batch_violations.agg(F.array(*rule_summaries).alias("findings")).select(
        F.inline("findings")
    )


def classify_batch_outcomes(observations: DataFrame) -> DataFrame:
    """Classify each batch by its outcome in a consumer without quarantine: 'model', 'fallback' or 'lost'."""
    is_invalid = first_violated_rule(result_table_rules()).isNotNull()
    counts = observations.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_invalid).alias("bad_rows"),
        F.count_if(~is_invalid & is_train_by_key()).alias("train_rows"),
    )
    route = (
        F.when(F.col("bad_rows") > 0, "lost")
        .when(F.least("train_rows", "test_rows") == 0, "fallback")
        .otherwise("model")
    )
    test_rows = F.col("row_count") - F.col("bad_rows") - F.col("train_rows")
    return counts.withColumn("test_rows", test_rows).withColumn("route", route)


def reconcile(observations: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compare the latest observed count with the latest stored count for each entity and year."""
    observed = get_latest_counts(observations).withColumnRenamed(
        "reported_deaths", "observed_deaths"
    )
    counts = predictions.select(
        *REPORT_KEY, *WRITE_ORDER, F.col("reported_deaths").alias("stored_deaths")
    )
    stored = get_latest_records(counts, REPORT_KEY, WRITE_ORDER).drop(*WRITE_ORDER)
    status = (
        F.when(F.isnull("stored_deaths"), "not_stored")
        .when(F.isnull("observed_deaths"), "not_observed")
        .when(F.col("observed_deaths") == F.col("stored_deaths"), "equal")
        .otherwise("differs")
    )
    return observed.join(stored, list(REPORT_KEY), "full").withColumn("status", status)


def find_name_variants(reports: DataFrame) -> DataFrame:
    """Find entity names that differ only in case, spacing or Unicode form, with their most frequent spelling."""
    spellings = reports.groupBy("entity").agg(F.count("*").alias("row_count"))
    name_window = Window.partitionBy("name")
    most_frequent_spelling = F.min(F.struct(-F.col("row_count"), "entity")).over(
        name_window
    )["entity"]
    return (
        spellings.withColumn("name", normalize_name(F.col("entity")))
        .withColumns(
            {
                "usual_entity": most_frequent_spelling,
                "variant_count": F.count("*").over(name_window),
            }
        )
        .where(F.col("variant_count") > 1)
        .drop("name")
    )


def normalize_name(entity: Column) -> Column:
    """Normalize a name's case, spacing and Unicode form. Uses a pandas UDF, so deduplicate the names first."""

    @F.pandas_udf("string")
    def to_nfc_lowercase(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return to_nfc_lowercase(F.regexp_replace(F.trim(entity), " +", " "))


def find_year_gaps(observations: DataFrame) -> DataFrame:
    """Find each range of years with no complete report between two reported years of an entity."""
    entity_years = (
        observations.where(is_complete())
        .groupBy("entity")
        .agg(F.sort_array(F.collect_set("year")).alias("years"))
    )
    reported_years = entity_years.select(
        "entity", "years", F.posexplode("years").alias("index", "year")
    )
    next_year = F.get("years", F.col("index") + 1)
    gap_length = next_year.cast("bigint") - F.col("year") - 1
    return reported_years.where(gap_length > 0).select(
        "entity",
        (F.col("year") + 1).alias("gap_start"),
        (next_year - 1).alias("gap_end"),
        gap_length.alias("missing_years"),
    )


def compute_daily_model_quality(predictions: DataFrame) -> DataFrame:
    """Compute fallback and degenerate R-squared row counts, median R-squared, RMSE and MAE per write date."""
    date_column = "created_date"
    row_count = F.col("rows")
    # Rows from the same write share an R-squared value, so this yields roughly one row per write.
    write_stats = materialize(
        predictions.groupBy(
            F.col("created_at").cast("date").alias(date_column), "model_r2"
        ).agg(
            F.count("*").alias("rows"),
            F.count_if(F.isnull("model_rmse")).alias("fallbacks"),
            F.sum(absolute_error()).alias("errors"),
            F.sum(absolute_error() ** 2).alias("squared_errors"),
        )
    )
    has_finite_r2 = is_finite(F.col("model_r2"))
    medians = compute_exact_median(
        write_stats.where(has_finite_r2), date_column, "model_r2", "rows"
    )
    return (
        write_stats.unionByName(medians, allowMissingColumns=True)
        .groupBy(date_column)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum("fallbacks").alias("fallback_rows"),
            F.sum(F.when(~has_finite_r2, row_count).otherwise(0)).alias(
                "degenerate_rows"
            ),
            F.max("median").alias("median_r2"),
            F.sqrt(F.sum("squared_errors") / F.sum(row_count)).alias("rmse"),
            (F.sum("errors") / F.sum(row_count)).alias("mae"),
        )
    )
