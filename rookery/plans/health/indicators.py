"""Health indicator statistics. Rows are not deduplicated, and NaN and infinite values are treated as null."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rookery.operators.aggregates import fill_missing_labels
from rookery.operators.correlation import partial_correlations
from rookery.operators.distribution import describe, unpivot_finite_values, frequencies
from rookery.operators.profiling import numeric_columns
from rookery.operators.regression import least_squares
from rookery.operators.significance import mann_whitney
from rookery.operators.sketches import approx_quantiles

METADATA_COLUMNS = ("year", "survey_round")
LIFE_EXPECTANCY_PREDICTORS = (
    "schooling",
    "income_composition",
    "gdp",
    "adult_mortality",
    "hiv_aids",
)


def get_indicator_columns(health: DataFrame) -> list[str]:
    """Return the numeric column names, excluding metadata columns."""
    return [name for name in numeric_columns(health) if name not in METADATA_COLUMNS]


def describe_indicators(health: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each indicator."""
    indicator_columns = get_indicator_columns(health)
    summary = describe(
        frequencies(
            unpivot_finite_values(health, indicator_columns, "indicator"), "indicator"
        ),
        "indicator",
    )
    return fill_missing_labels(
        summary.drop("iqr", "skewness"), "indicator", indicator_columns, zeros=["n"]
    )


def yearly_quartiles(health: DataFrame) -> DataFrame:
    """Compute approximate quartiles per indicator and year."""
    return approx_quantiles(
        health, get_indicator_columns(health), ["year"], "indicator"
    )


def status_rank_tests(health: DataFrame) -> DataFrame:
    """Run a Mann-Whitney U test per indicator, comparing developed and developing districts."""
    indicator_columns = get_indicator_columns(health)
    status = col("status")
    unpivoted = unpivot_finite_values(
        health.filter(status.isin("Developed", "Developing")),
        indicator_columns,
        "indicator",
        keep=[status],
    )
    test_results = mann_whitney(
        unpivoted, "value", status == "Developed", ["indicator"]
    )
    filled_results = fill_missing_labels(
        test_results, "indicator", indicator_columns, zeros=["n1", "n2", "u_stat"]
    )
    return filled_results.withColumnsRenamed(
        {"n1": "n_developed", "n2": "n_developing"}
    )


def correlations_given_schooling(health: DataFrame) -> DataFrame:
    """Correlate the other indicators with life expectancy, with and without controlling for schooling."""
    other_indicators = [
        name
        for name in get_indicator_columns(health)
        if name not in ("life_expectancy", "schooling")
    ]
    return partial_correlations(
        health, other_indicators, "life_expectancy", "schooling", "indicator"
    )


def fit_life_expectancy_regression(health: DataFrame) -> DataFrame:
    """Fit a linear regression of life expectancy on its main predictors."""
    return least_squares(health, "life_expectancy", LIFE_EXPECTANCY_PREDICTORS)
