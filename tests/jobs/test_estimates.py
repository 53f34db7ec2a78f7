"""Check that sketches and samples stay within their documented error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from rookery.plans.games import jobs as games
from rookery.plans.health import jobs as health
from tests.support.compare import collect_sorted_rows
from tests.support.datasets import to_records
from tests.support.textbook import is_finite


@pytest.mark.parametrize("job", [games.approx_players_per_opening])
def test_players_per_opening(dataset, result):
    players_by_opening = defaultdict(set)
    row_counts = Counter()
    for game in dataset.rows("games_raw"):
        if game.opening_code is not None:
            players_by_opening[game.opening_code] |= {game.white_id, game.black_id} - {
                None
            }
            row_counts[game.opening_code] += 1
    assert {row.opening_code: row.game_rows for row in to_records(result)} == row_counts
    pairs = [
        (row.approx_players, len(players_by_opening[row.opening_code]))
        for row in to_records(result)
    ]
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 3) for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    ) >= 0.98 * len(pairs)


@pytest.mark.parametrize("job", [games.approx_common_move_sequences])
def test_common_move_sequences(dataset, result):
    counts = Counter(
        game.moves for game in dataset.rows("games_raw") if game.moves is not None
    )
    total = counts.total()
    reported = result["moves"].to_pylist()
    assert len(reported) == len(set(reported))
    assert {moves for moves, count in counts.items() if count > 0.002 * total} <= set(
        reported
    )
    for row in to_records(result):
        assert row.total_rows == total
        assert counts[row.moves] >= 0.001 * total
        assert abs(row.approx_rows - counts[row.moves]) <= 0.001 * total


@pytest.mark.parametrize("job", [health.approx_indicator_quartiles])
def test_yearly_quartiles(dataset, result):
    samples = defaultdict(list)
    indicators = dataset.query(
        "SELECT * EXCLUDE (area, country, status, survey_round) FROM health_indicators"
    )
    for row in indicators.to_pylist():
        year = row.pop("year")
        for indicator, value in row.items():
            if is_finite(value):
                samples[indicator, year].append(value)
    assert [row[:3] for row in collect_sorted_rows(result)] == sorted(
        (*key, len(values)) for key, values in samples.items()
    )
    for row in to_records(result):
        values = np.array(samples[row.indicator, row.year])
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (values < estimate).sum() <= (quantile + 0.001) * row.n + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * row.n - 1


@pytest.mark.parametrize("job", [games.rated_scatter_sample])
def test_scatter_sample_is_representative(dataset, result):
    points = {
        (game.game_id, game.white_rating, game.turns)
        for game in dataset.games()
        if game.rated
    }
    eligible = [point for point in points if None not in point]
    sampled = collect_sorted_rows(result)
    assert len(set(sampled)) == len(sampled) == min(500, len(eligible))
    assert set(sampled) <= set(eligible)
    for sample, population in zip(zip(*sampled), zip(*eligible)):
        assert abs(np.mean(sample) - np.mean(population)) <= 0.2 * np.std(population)
