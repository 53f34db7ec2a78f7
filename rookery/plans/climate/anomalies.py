"""Temperature anomaly transformations. The ``mean`` column holds degrees above or below a baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    month,
    regr_slope,
    sequence,
    when,
    year,
    zeroifnull,
)

from rookery.functions.dates import decade, is_year_month, month_label, parse_year_month
from rookery.functions.labels import flag
from rookery.functions.numbers import finite, split_at_baseline
from rookery.operators.constraints import violating_rows
from rookery.operators.reshape import pivot
from rookery.operators.windows import series_stats

DEFAULT_SOURCE = "GISTEMP"
MODERN_ERA_START_YEAR = 1950
SMOOTHING_WINDOW_SIZE = 10

_READING_KEY = ("station_id", "source", "year")


def annual_trends(annual: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Return each station's annual anomalies with a rolling mean, a split at the baseline and a hottest-year flag.

    The trailing window covers ten rows rather than ten years, and needs only one non-null value.
    """
    readings_df = annual.filter(col("source") == source).select(
        "station_id", "year", finite("mean").alias("anomaly")
    )
    stats_df = series_stats(
        readings_df,
        ["station_id"],
        ["year"],
        "anomaly",
        size=SMOOTHING_WINDOW_SIZE,
        min_values=1,
    )
    above, below = split_at_baseline("anomaly")
    return stats_df.select(
        *readings_df.columns,
        col("rolling_mean").alias("rolling_10"),
        above.alias("above_baseline"),
        below.alias("below_baseline"),
        col("is_peak").alias("is_hottest"),
    )


def warming_trends(annual: DataFrame, since: int = MODERN_ERA_START_YEAR) -> DataFrame:
    """Compute the least-squares slope of annual anomalies per station and source, in degrees per decade."""
    readings_df = (
        annual.filter(col("year") >= since)
        .select(*_READING_KEY, finite("mean").alias("anomaly"))
        .dropna()
    )
    grouped = readings_df.distinct().groupBy("station_id", "source")
    return grouped.agg(
        count("*").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        (regr_slope("anomaly", "year") * 10).alias("warming_per_decade"),
    )


def unreadable_months(monthly: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Return the source's rows whose ``year`` isn't formatted like ``1986-01``, with a rejection reason."""
    return violating_rows(
        monthly.filter(col("source") == source),
        {"month_format": ~flag(is_year_month("year"))},
    )


def _monthly_totals(monthly: DataFrame, source: str, since: int) -> DataFrame:
    """Compute the count ``n`` and sum ``total`` of finite anomalies per ``year`` and ``month``, across all stations."""
    anomaly = finite("mean")
    month_start = parse_year_month("year")
    # Valid year-month strings sort by year, and a string comparison can be pushed down to the scan.
    recent_df = monthly.filter(
        (col("source") == source)
        & (col("year") >= f"{since:04d}")
        & is_year_month("year")
    )
    totals_df = recent_df.groupBy("year").agg(
        count(anomaly).alias("n"), F.sum(anomaly).alias("total")
    )
    parsed_df = totals_df.withColumns(
        {
            "year": year(month_start).cast("bigint"),
            "month": month(month_start).cast("bigint"),
        }
    )
    return parsed_df.filter(col("n") > 0)


def month_by_decade(
    monthly: DataFrame, source: str = DEFAULT_SOURCE, since: int = MODERN_ERA_START_YEAR
) -> DataFrame:
    """Average anomalies across all stations for every month of each decade with readings. Duplicates are included."""
    totals_df = _monthly_totals(monthly, source, since).select(
        decade("year").alias("decade"), "month", "n", "total"
    )
    # Explode each total to all twelve months but count it only in its own, so months without readings appear too.
    exploded_df = totals_df.withColumn(
        "cell", explode(sequence(lit(1), lit(12).cast("bigint")))
    )
    n, total = (
        F.sum(when(col("month") == col("cell"), col(name))) for name in ("n", "total")
    )
    grouped = exploded_df.groupBy(
        "decade", col("cell").alias("month"), month_label("cell").alias("month_label")
    )
    return grouped.agg(
        zeroifnull(n).alias("readings"), (total / n).alias("avg_anomaly")
    )


def warming_by_month(
    monthly: DataFrame, source: str = DEFAULT_SOURCE, since: int = MODERN_ERA_START_YEAR
) -> DataFrame:
    """Compute each calendar month's regression slope per decade, from its yearly means across all stations."""
    grouped = _monthly_totals(monthly, source, since).groupBy(
        "month", month_label("month").alias("month_label")
    )
    return grouped.agg(
        count("*").alias("years"),
        F.sum("n").alias("readings"),
        (regr_slope(col("total") / col("n"), "year") * 10).alias("warming_per_decade"),
    )


def month_by_decade_wide(long_df: DataFrame) -> DataFrame:
    """Pivot the result of ``month_by_decade`` for a heat map, with one row per month and one column per decade."""
    return pivot(long_df, ["month", "month_label"], "decade", "avg_anomaly")
