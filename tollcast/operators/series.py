"""Gap filling and outbreak detection on each area's yearly time series.

Reports are first deduplicated to one per year, so window partition size is bounded by the number of years,
regardless of how many reports an area has sent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollcast.operators.ordering import get_latest_records
from tollcast.operators.quality import normalize_name
from tollcast.operators.reports import SEND_ORDER
from tollcast.schemas import REPORT_KEY

BASELINE_YEARS = 5
MIN_BASELINE_YEARS = 3
MIN_OUTBREAK_DEATHS = 10
OUTBREAK_FACTOR = 2


def build_gap_filled_series(reports: DataFrame) -> DataFrame:
    """Return one row per area and year, from its first to its last reported year, using its most frequent spelling.

    Reported years carry the `obs_id` and count of the latest report. Missing years are flagged with `is_filled`, and
    their `deaths` are linearly interpolated between the adjacent reported years.
    """
    distinct_reports = reports.select(
        *REPORT_KEY, "reported_deaths", *SEND_ORDER
    ).distinct()
    latest_by_variant = get_latest_records(
        distinct_reports, REPORT_KEY, SEND_ORDER, F.count("*").alias("uses")
    )
    name_variants = latest_by_variant.groupBy("entity").agg(
        F.sum("uses").alias("uses"),
        F.collect_list(F.struct("year", "reported_deaths", *SEND_ORDER)).alias("years"),
    )
    area_window = Window.partitionBy("area")
    canonical_name = F.min(F.struct(-F.col("uses"), "entity")).over(area_window)[
        "entity"
    ]
    normalized = name_variants.withColumn(
        "area", normalize_name(F.col("entity"))
    ).withColumn("entity", canonical_name)
    latest_by_area = get_latest_records(
        normalized.select("area", "entity", F.inline("years")),
        ["area", "year"],
        SEND_ORDER,
    )

    deaths = F.col("reported_deaths").cast("double")
    year_offset = F.col("step")
    year_delta = F.coalesce(
        F.lead("year").over(area_window.orderBy("year")) - F.col("year"), F.lit(1)
    )
    deaths_delta = F.coalesce(
        F.lead(deaths).over(area_window.orderBy("year")) - deaths, F.lit(0.0)
    )
    return (
        latest_by_area.withColumns({"span": year_delta, "rise": deaths_delta})
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .select(
            "entity",
            (F.col("year") + year_offset).alias("year"),
            (deaths + F.col("rise") * year_offset / F.col("span")).alias("deaths"),
            (year_offset > 0).alias("is_filled"),
            F.when(year_offset == 0, F.col("obs_id")).alias("obs_id"),
        )
    )


def outbreaks(counts: DataFrame) -> DataFrame:
    """Find runs of consecutive years in which an entity's count is at least 10 and more than twice its baseline.

    `counts` must have one row per entity and year; negative counts are ignored. The baseline is the moving average
    of the previous five reported years and requires at least three. A missing year ends a run.
    """
    entity_window = Window.partitionBy("entity").orderBy("year")
    deaths = F.col("reported_deaths")
    baseline_window = entity_window.rowsBetween(-BASELINE_YEARS, -1)
    baseline = F.when(
        F.count("*").over(baseline_window) >= MIN_BASELINE_YEARS,
        F.avg(deaths).over(baseline_window),
    )
    return (
        counts.filter(deaths >= 0)
        .withColumn("baseline", baseline)
        .filter(
            (deaths >= MIN_OUTBREAK_DEATHS)
            & (deaths > OUTBREAK_FACTOR * F.col("baseline"))
        )
        .withColumn(
            "run", F.col("year").cast("bigint") - F.row_number().over(entity_window)
        )
        .groupBy("entity", "run")
        .agg(
            F.min("year").alias("start_year"),
            F.max("year").alias("end_year"),
            F.min(F.struct(-deaths, "year"))["year"].alias("peak_year"),
            F.max(deaths).alias("peak_deaths"),
            F.sum(deaths).alias("total_deaths"),
            F.sum(deaths - F.col("baseline")).alias("excess_deaths"),
        )
        .drop("run")
    )
