import math

import numpy as np
import pytest

from rookery.operators.binning import density_grid, histogram
from rookery.operators.distribution import box_stats, describe, frequencies, quantiles
from tests.support.compare import assert_rows

SKEWED_VALUES = [1, 2, 2, 3, 10, 25]


@pytest.fixture
def table_of(frame):
    def build_frequency_table(**groups):
        values = [(name, value) for name, sample in groups.items() for value in sample]
        return frequencies(frame("name string, value double", values), "name")

    return build_frequency_table


def test_describe_handles_small_constant_and_non_finite_samples(table_of):
    freq_df = table_of(
        skewed=[*SKEWED_VALUES, None, math.nan, math.inf],
        flat=[0.1] * 3,
        two=[1, 2],
        one=[5],
        none=[None],
    )
    expected = [
        ("skewed", 6, 43 / 6, 9.325592, 1, 2, 2.5, 8.25, 25, 6.25, 1.890798),
        ("flat", 3, 0.1, 0, 0.1, 0.1, 0.1, 0.1, 0.1, 0, 0),
        ("two", 2, 1.5, math.sqrt(0.5), 1, 1.25, 1.5, 1.75, 2, 0.5, None),
        ("one", 1, 5, None, 5, 5, 5, 5, 5, 0, None),
    ]
    assert_rows(describe(freq_df, "name"), expected, tolerance=1e-6)


def test_quantiles_are_exact_regardless_of_cardinality(table_of, at_any_size):
    rng = np.random.default_rng(3)
    samples = {
        "all_differ": rng.lognormal(size=997).tolist(),
        "tied": [0.0] * 400 + rng.normal(size=90).tolist(),
    }
    levels = {"lowest": 0, "p01": 0.01, "median": 0.5, "p95": 0.95, "highest": 1}
    expected = [
        (name, len(values), *np.quantile(values, list(levels.values())))
        for name, values in samples.items()
    ]
    assert_rows(quantiles(table_of(**samples), "name", levels), expected)


def test_whiskers_end_at_observed_values_or_box_edges(table_of):
    stats_df = box_stats(table_of(skewed=SKEWED_VALUES, gapped=[0, 0, 0, 100]), "name")
    assert_rows(
        stats_df,
        [
            ("skewed", 6, 2.0, 2.5, 8.25, 1.0, 10.0, 1),
            ("gapped", 4, 0.0, 0.0, 25.0, 0.0, 25.0, 1),
        ],
    )


def test_histogram_matches_numpy_including_values_on_bin_edges(table_of):
    samples = {
        "integers": list(range(1, 222)),
        "tenths": [n / 10 for n in range(-50, 51)],
    }
    samples |= {"flat": [1, 1], "few": SKEWED_VALUES}
    expected = []
    for name, values in samples.items():
        counts, edges = np.histogram(values, 50)
        expected += [
            (name, index, edges[index], edges[index + 1], counts[index])
            for index in range(50)
        ]
    assert_rows(histogram(table_of(**samples), "name", 50), expected)


def test_density_grid_matches_numpy(frame):
    points = np.random.default_rng(4).integers(0, 31, size=(400, 2))
    counts, x_edges, y_edges = np.histogram2d(*points.T, bins=6)
    expected = [
        (i, j, x_edges[i], y_edges[j], int(counts[i, j]))
        for i, j in zip(*counts.nonzero())
    ]
    assert_rows(
        density_grid(
            frame("x bigint, y bigint", [*points.tolist(), (99, None)]), "x", "y", 6
        ),
        expected,
    )
