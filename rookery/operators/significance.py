"""Hypothesis tests and effect sizes. Statistics that are undefined for the data are null.

The ``in_first`` condition assigns rows to two samples: true for the first, false for the second,
and null for neither. With ``by``, a test runs for every group in the same pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from rookery.functions import ColumnOrName, as_column
from rookery.functions.numbers import finite
from rookery.functions.probability import (
    chi_square_tail,
    normal_two_sided,
    student_critical,
    student_two_sided,
)
from rookery.operators.aggregates import varies
from rookery.operators.windows import running_totals
from rookery.runtime import materialize


def select_two_samples(
    df: DataFrame, value: ColumnOrName, in_first: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Select ``value`` and ``in_first`` for rows that have a finite value and belong to either sample."""
    samples = df.select(
        *by, finite(value).alias("value"), as_column(in_first).alias("in_first")
    )
    return samples.dropna(subset=["value", "in_first"])


def sample_moments(
    df: DataFrame, value: ColumnOrName, in_first: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each sample's size, mean and sample variance: ``n1``, ``mean1``, ``var1`` and likewise for sample 2."""
    agg_exprs = []
    for sample, in_sample in ((1, col("in_first")), (2, ~col("in_first"))):
        sample_value = when(in_sample, col("value"))
        agg_exprs += [
            F.count(sample_value).alias(f"n{sample}"),
            avg(sample_value).alias(f"mean{sample}"),
            (var_samp(sample_value) * varies(sample_value).cast("int")).alias(
                f"var{sample}"
            ),
        ]
    return select_two_samples(df, value, in_first, by).groupBy(*by).agg(*agg_exprs)


def rate_moments(
    counts: DataFrame,
    successes: ColumnOrName,
    trials: ColumnOrName,
    in_first: ColumnOrName,
) -> DataFrame:
    """Compute ``sample_moments`` for two binary samples from pre-aggregated success and trial counts."""
    agg_exprs = []
    for sample, in_sample in ((1, as_column(in_first)), (2, ~as_column(in_first))):
        num_successes, n = (
            zeroifnull(F.sum(when(in_sample, as_column(count))))
            for count in (successes, trials)
        )
        agg_exprs += [
            n.alias(f"n{sample}"),
            try_divide(num_successes, n).alias(f"mean{sample}"),
            when(n > 1, num_successes / n * (n - num_successes) / (n - 1)).alias(
                f"var{sample}"
            ),
        ]
    return counts.agg(*agg_exprs)


def compare_means(moments: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Add Welch's t-test, Cohen's d and a confidence interval for the difference of means to ``sample_moments``.

    ``cohens_d`` uses the unweighted average of the two variances. The interval is conservative,
    using the degrees of freedom of the smaller sample.
    """
    n1, n2, var1, var2, mean_diff = (
        col(name) for name in ("n1", "n2", "var1", "var2", "mean_diff")
    )
    is_testable = (n1 > 1) & (n2 > 1) & (var1 + var2 > 0)
    se1_sq, se2_sq = var1 / n1, var2 / n2
    dof = F.pow(se1_sq + se2_sq, 2) / (
        F.pow(se1_sq, 2) / (n1 - 1) + F.pow(se2_sq, 2) / (n2 - 1)
    )
    stats = {
        "t_stat": mean_diff / sqrt(se1_sq + se2_sq),
        "welch_df": dof,
        "cohens_d": mean_diff / sqrt((var1 + var2) / 2),
        "margin": sqrt(se1_sq + se2_sq)
        * student_critical(confidence, least(n1, n2) - 1),
    }
    return (
        moments.withColumn("mean_diff", col("mean1") - col("mean2"))
        .withColumns({name: when(is_testable, stat) for name, stat in stats.items()})
        .withColumns(
            {
                "p_value": student_two_sided("t_stat", "welch_df"),
                "ci_low": mean_diff - col("margin"),
                "ci_high": mean_diff + col("margin"),
            }
        )
        .drop("margin")
    )


def mann_whitney(
    df: DataFrame, value: ColumnOrName, in_first: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Run the Mann-Whitney U test: ``n1``, ``n2``, the first sample's ``u_stat``, ``z`` and the two-sided ``p_value``.

    Uses the normal approximation with tie and continuity corrections. Instead of ranking rows, both
    samples are counted per distinct value, and a running total gives the count below each value.
    """
    counts = select_two_samples(df, value, in_first, by).groupBy(*by, "value")
    counts = counts.agg(
        count_if("in_first").alias("first"), count_if(~col("in_first")).alias("second")
    )
    cumulative = running_totals(materialize(counts), by, "value", ["first", "second"])
    tie_count = (col("first") + col("second")).cast("double")
    total = col("first_total") + col("second_total")
    sums = cumulative.groupBy(*by).agg(
        zeroifnull(F.sum("first")).alias("n1"),
        zeroifnull(F.sum("second")).alias("n2"),
        zeroifnull(
            F.sum(col("first") * (col("second_before") + col("second") / 2))
        ).alias("u_stat"),
        # total^3 - sum(tie_count^3), rearranged to avoid catastrophic cancellation.
        F.sum(tie_count * (total - tie_count) * (total + tie_count)).alias("untied"),
    )
    num_pairs = col("n1").cast("double") * col("n2")
    n = (col("n1") + col("n2")).cast("double")
    variance = try_divide(num_pairs * col("untied"), 12 * n * (n - 1))
    z = try_divide(F.abs(col("u_stat") - num_pairs / 2) - 0.5, sqrt(variance))
    return (
        sums.withColumn("z", z)
        .withColumn("p_value", normal_two_sided("z"))
        .drop("untied")
    )


def with_expected_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``expected_<column>`` to a contingency table: the expected counts under independence."""
    margins = table.agg(struct(*(F.sum(name).alias(name) for name in columns))).scalar()
    row_total = sum(col(name) for name in columns).cast("double")
    total = sum(col("_margins")[name] for name in columns)
    expected = {
        f"expected_{name}": try_divide(row_total * col("_margins")[name], total)
        for name in columns
    }
    return table.withColumn("_margins", margins).withColumns(expected).drop("_margins")


def chi_square(
    table: DataFrame, columns: Sequence[str], correction: bool = True
) -> DataFrame:
    """Run Pearson's test of independence on a contingency table: ``n``, ``chi_square``, ``dof`` and ``p_value``.

    All-zero rows and columns are ignored. With one degree of freedom, ``correction``
    applies Yates's continuity correction, reducing each absolute difference by 0.5.
    """

    def chi2_stat(adjustment: float) -> Column:
        cells = [(col(name), col(f"expected_{name}")) for name in columns]
        diffs = [
            (greatest(F.abs(obs - expected) - adjustment, lit(0.0)), expected)
            for obs, expected in cells
        ]
        return F.sum(
            sum(
                zeroifnull(try_divide(diff * diff, expected))
                for diff, expected in diffs
            )
        )

    row_total = sum(col(name) for name in columns)
    nonzero_columns = sum((F.sum(name) > 0).cast("bigint") for name in columns)
    dof = when(
        F.sum(row_total) > 0, (count_if(row_total > 0) - 1) * (nonzero_columns - 1)
    ).otherwise(0)
    result = with_expected_counts(table, columns).agg(
        zeroifnull(F.sum(row_total)).alias("n"),
        when(dof == 1, chi2_stat(0.5 if correction else 0.0))
        .when(dof > 1, chi2_stat(0.0))
        .alias("chi_square"),
        dof.alias("dof"),
    )
    return result.withColumn("p_value", chi_square_tail("chi_square", "dof"))
