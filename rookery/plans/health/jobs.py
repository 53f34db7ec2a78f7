"""Jobs on ``health_indicators``. Rows are not deduplicated, and NaN and infinite values are treated as null."""

from pyspark.sql import DataFrame, SparkSession

from rookery.operators.correlation import correlation_matrix
from rookery.plans.health import indicators
from rookery.sources.inputs import read_input


def _read_health_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "health_indicators")


def indicator_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for each indicator, with exact quartiles."""
    return indicators.describe_indicators(_read_health_indicators(spark, data_dir))


def approx_indicator_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per indicator and year, with a relative rank error of at most 0.001.

    Unlike ``indicator_describe``, this needs a single scan and no sort, so it suits quick exploration
    of a large table.
    """
    return indicators.yearly_quartiles(_read_health_indicators(spark, data_dir))


def indicator_status_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test which indicators differ between developed and developing districts.

    Uses the Mann-Whitney U test because many indicators are too skewed to compare by their means.
    """
    return indicators.status_rank_tests(_read_health_indicators(spark, data_dir))


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns, using pairwise complete observations.

    Missing values in one column therefore don't affect other pairs. The correlation is undefined if
    either column is constant.
    """
    return correlation_matrix(_read_health_indicators(spark, data_dir))


def indicator_partial_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's partial correlation with life expectancy, controlling for schooling.

    Schooling correlates with both wealth and health, so it can inflate the unadjusted correlation ``r``.
    """
    return indicators.correlations_given_schooling(
        _read_health_indicators(spark, data_dir)
    )


def life_expectancy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of life expectancy on schooling, income, mortality and HIV.

    Each coefficient is in years per unit of its predictor, with the others held fixed. Rows missing
    any of the six values are excluded.
    """
    return indicators.fit_life_expectancy_regression(
        _read_health_indicators(spark, data_dir)
    )
