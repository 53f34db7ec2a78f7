"""Jobs that read the ``temp_annual`` and ``temp_monthly`` tables."""

from pyspark.sql import DataFrame, SparkSession

from rookery.plans.climate import anomalies
from rookery.runtime import resolve_output_dir
from rookery.sources.inputs import read_input
from rookery.sources.tables import Table


def annual_anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's annual anomalies with a rolling mean and its hottest year flagged.

    Uses the GISTEMP source. The trailing window covers ten rows, so it spans more years where there
    are gaps. The anomaly is also split at the baseline, for shading a chart.
    """
    return anomalies.annual_trends(read_input(spark, data_dir, "temp_annual"))


def station_warming_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the warming rate since 1950 for each station and source.

    The rate is the least-squares slope in degrees per decade, or null with only one year of data.
    """
    return anomalies.warming_trends(read_input(spark, data_dir, "temp_annual"))


def month_by_decade_anomaly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the mean anomaly per month and decade since 1950.

    Uses the GISTEMP source across all stations. Also writes the heat map to ``month_by_decade_wide``,
    and rows whose month isn't formatted like ``1986-01`` to ``temp_monthly_quarantine``.
    """
    monthly_df = read_input(spark, data_dir, "temp_monthly")
    output_root = resolve_output_dir(spark, output_dir)
    Table(spark, f"{output_root}/temp_monthly_quarantine").replace(
        anomalies.unreadable_months(monthly_df)
    )
    long_df = Table(spark, f"{output_root}/month_by_decade").replace(
        anomalies.month_by_decade(monthly_df)
    )
    Table(spark, f"{output_root}/month_by_decade_wide").replace(
        anomalies.month_by_decade_wide(long_df)
    )
    return long_df


def monthly_warming_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each calendar month's warming rate since 1950, to distinguish overall from seasonal warming."""
    return anomalies.warming_by_month(read_input(spark, data_dir, "temp_monthly"))
