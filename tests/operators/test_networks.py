import logging
import re
from random import Random

import pytest

from rookery.operators.claims import find_rejected_claimants
from rookery.operators.graph import connected_components, pinned_edges
from rookery.operators.paired_comparisons import bradley_terry
from rookery.operators.skew import MIN_SPLIT_ROWS_SETTING
from rookery.runtime import materialize
from tests.support import textbook
from tests.support.compare import assert_rows, get_physical_plan
from tests.support.shuffles import shuffles_of


def test_connected_components_handles_long_chain_hub_and_self_loops(frame):
    chain = [(f"link{n:04d}", f"link{n + 1:04d}") for n in range(600)]
    hub = [("hub", f"fan{n}") for n in range(300)]
    edges = [*chain, *hub, *hub, ("loner", "loner"), ("x", "y"), ("y", "x"), ("x", "x")]
    assert_rows(
        connected_components(frame("s string, t string", edges), "s", "t"),
        textbook.components(edges),
    )


def test_bradley_terry_converges_when_one_pair_plays_most_games(frame):
    hot_pair_results = [("ann", "bob", 1.0)] * 2_000 + [("bob", "ann", 1.0)] * 1_000
    one_sided_results = [("ann", f"novice{n}", 1.0) for n in range(60)]
    results = [*hot_pair_results, *one_sided_results, ("far", "apart", 0.5)]
    games_df = frame(
        "s string, t string, won double", [*results, ("solo", "solo", 1.0)]
    )
    strengths_df = bradley_terry(games_df, "s", "t", "won")
    assert_rows(
        strengths_df.select("contestant", "strength"),
        textbook.fit_bradley_terry(results).items(),
        tolerance=0.01,
    )


def test_bradley_terry_converges_on_chain_graph(frame, caplog):
    results = [
        (f"rung{n + 1}", f"rung{n}", float(game < 300))
        for n in range(100)
        for game in range(500)
    ]
    with caplog.at_level(logging.INFO, "rookery"):
        strengths_df = bradley_terry(
            frame("s string, t string, won double", results), "s", "t", "won"
        )
    assert_rows(
        strengths_df.select("contestant", "strength"),
        textbook.fit_bradley_terry(results).items(),
        tolerance=0.01,
    )
    assert int(re.search(r"settled in (\d+) passes", caplog.text)[1]) <= 35


def test_pinned_edges_join_vertex_values_without_reshuffling_edges(frame, as_if_large):
    edges = [(0, n) for n in range(1, 40)] + [(n, n + 1) for n in range(1, 39)]
    edges_df = materialize(frame("a bigint, b bigint", edges))
    values_df = materialize(
        frame("vertex bigint, value bigint", [(n, -n) for n in range(40)])
    )
    with pinned_edges(edges_df, values_df) as with_values:
        joined_df = with_values(values_df, "value").select(
            "a", "b", "value_a", "value_b"
        )
        assert_rows(joined_df, [(a, b, -a, -b) for a, b in edges])
        plan = get_physical_plan(joined_df)
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan)
    assert all(
        "REPARTITION_BY_NUM" in args
        for columns, args in exchanges
        if "a#" in columns and "b#" in columns
    )


def test_hub_value_is_shuffled_once_per_cell_regardless_of_shuffle_partitions(
    spark, as_if_large, configure
):
    edges_df = materialize(
        spark.range(60_000).selectExpr("id % 60 AS a", "60 + id div 60 AS b")
    )
    values_df = materialize(
        spark.range(1_060).selectExpr("id AS vertex", "-id AS value")
    )
    configure({"spark.sql.shuffle.partitions": "100", MIN_SPLIT_ROWS_SETTING: "100000"})
    with pinned_edges(edges_df, values_df) as with_values, shuffles_of(
        spark
    ) as shuffle_metrics:
        assert (
            with_values(values_df, "value")
            .filter("value_a = -a AND value_b = -b")
            .count()
            == 60_000
        )
    assert (
        shuffle_metrics["rows"]
        <= 2 * 1_060 + 61 * spark.sparkContext.defaultParallelism
    )


def random_claims() -> list[tuple[int, int]]:
    rng = Random(5)
    return [
        (claimant, item)
        for claimant in range(150)
        for item in rng.sample(range(120), rng.randint(1, 3))
    ]


@pytest.mark.parametrize(
    "claims",
    [
        pytest.param([(1, 1), (2, 1), (2, 2), (3, 2)], id="the refused block nobody"),
        pytest.param(
            [(claimant, 0) for claimant in range(200)], id="all want the same"
        ),
        pytest.param(
            [(claimant, claimant + step) for claimant in range(500) for step in (0, 1)],
            id="long chain",
        ),
        pytest.param(random_claims(), id="random"),
    ],
)
def test_claim_resolution_matches_sequential_processing(frame, claims):
    assert_claims_resolved_in_order(frame, claims)


def test_claim_resolution_handles_chain_across_ranges_and_skewed_claimants(
    frame, configure
):
    configure({MIN_SPLIT_ROWS_SETTING: "250"})
    chain = [(claimant, claimant + step) for claimant in range(500) for step in (0, 1)]
    assert_claims_resolved_in_order(
        frame,
        chain
        + [(claimant, item) for claimant in (200, 490) for item in range(1000, 1500)],
    )


def assert_claims_resolved_in_order(frame, claims: list[tuple[int, int]]) -> None:
    claimed_items, rejected_claimants = set(), []
    for claimant in sorted({claimant for claimant, _ in claims}):
        requested_items = {item for requester, item in claims if requester == claimant}
        if requested_items & claimed_items:
            rejected_claimants.append((claimant,))
        else:
            claimed_items |= requested_items
    assert_rows(
        find_rejected_claimants(
            frame("batch bigint, game bigint", claims), "batch", "game"
        ),
        rejected_claimants,
    )
