"""In-memory reference implementations of statistics, following their textbook definitions."""

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def student_t_p_value(t: float, dof: float) -> float:
    """Compute the two-sided p-value by integrating the density with the substitution x = sqrt(dof) * tan(angle)."""
    nodes, weights = np.polynomial.legendre.leggauss(20)
    edges = np.linspace(0, math.atan(abs(t) / math.sqrt(dof)), 401)
    half_width = (edges[1] - edges[0]) / 2
    angles = (edges[:-1] + half_width)[:, None] + half_width * nodes
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return max(
        1
        - 2 * scale * half_width * float((np.cos(angles) ** (dof - 1) @ weights).sum()),
        0.0,
    )


def student_t_critical_value(confidence: float, dof: float) -> float:
    low, high = 0.0, 100.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if student_t_p_value(middle, dof) > 1 - confidence
            else (low, middle)
        )
    return low


def welch_t_test(
    sample1: Sequence[float], sample2: Sequence[float]
) -> dict[str, float | None]:
    n1, n2 = len(sample1), len(sample2)
    if min(n1, n2) < 2 or len(set(sample1)) == len(set(sample2)) == 1:
        return dict.fromkeys(
            ["t_stat", "welch_df", "p_value", "cohens_d", "ci_low", "ci_high"]
        )
    mean_diff = np.mean(sample1) - np.mean(sample2)
    v1 = np.var(sample1, ddof=1)
    v2 = np.var(sample2, ddof=1)
    std_error = math.sqrt(v1 / n1 + v2 / n2)
    dof = std_error**4 / ((v1 / n1) ** 2 / (n1 - 1) + (v2 / n2) ** 2 / (n2 - 1))
    margin = std_error * student_t_critical_value(0.95, min(n1, n2) - 1)
    return {
        "t_stat": mean_diff / std_error,
        "welch_df": dof,
        "p_value": student_t_p_value(mean_diff / std_error, dof),
        "cohens_d": mean_diff / math.sqrt((v1 + v2) / 2),
        "ci_low": mean_diff - margin,
        "ci_high": mean_diff + margin,
    }


def mann_whitney_u_test(sample1: Sequence[float], sample2: Sequence[float]) -> tuple:
    """Return both sample sizes, the U statistic from pairwise comparisons, the z-score and the p-value."""
    n1 = len(sample1)
    n2 = len(sample2)
    n = len(sample1) + len(sample2)
    u = float(
        np.greater.outer(sample1, sample2).sum()
        + np.equal.outer(sample1, sample2).sum() / 2
    )
    tie_counts = Counter([*sample1, *sample2]).values()
    if not n1 or not n2 or len(tie_counts) == 1:
        return n1, n2, u, None, None
    variance = (
        n1 * n2 / 12 * (n + 1 - sum(c**3 - c for c in tie_counts) / (n * (n - 1)))
    )
    z = (abs(u - n1 * n2 / 2) - 0.5) / math.sqrt(variance)
    return n1, n2, u, z, min(math.erfc(z / math.sqrt(2)), 1.0)


def components(edges: Sequence[tuple]) -> list[tuple]:
    """Find connected components and return (vertex, smallest vertex in its component, component size) tuples."""
    component_by_vertex = {}
    for a, b in edges:
        component_a = component_by_vertex.setdefault(a, {a})
        component_b = component_by_vertex.setdefault(b, {b})
        if component_a is not component_b:
            smaller, larger = sorted([component_a, component_b], key=len)
            larger |= smaller
            component_by_vertex.update(dict.fromkeys(smaller, larger))
    distinct = {id(members): members for members in component_by_vertex.values()}
    return [
        (vertex, members[0], len(members))
        for members in map(sorted, distinct.values())
        for vertex in members
    ]


def fit_bradley_terry(results: Sequence[tuple[str, str, float]]) -> dict[str, float]:
    """Fit strengths by running Zermelo's iteration to convergence, with a prior of ten draws against strength 1."""
    names = sorted(
        {name for player_a, player_b, _ in results for name in (player_a, player_b)}
    )
    index = {name: position for position, name in enumerate(names)}
    player_idx = np.array(
        [
            index[name]
            for player_a, player_b, _ in results
            for name in (player_a, player_b)
        ],
        dtype=int,
    )
    opponent_idx = player_idx.reshape(-1, 2)[:, ::-1].ravel()
    points = np.bincount(
        player_idx,
        [score for *_, score_a in results for score in (score_a, 1 - score_a)],
    )
    strength = np.ones(len(names))
    prev_strength = np.zeros(len(names))
    while not np.allclose(strength, prev_strength, rtol=1e-9, atol=0):
        denominator = np.bincount(
            player_idx, 1 / (strength[player_idx] + strength[opponent_idx])
        ) + 10 / (strength + 1)
        strength, prev_strength = (points + 5) / denominator, strength
    return dict(zip(names, strength.tolist()))
