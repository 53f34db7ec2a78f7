import random
from fractions import Fraction
from itertools import combinations

import pytest

from rookery.catalog import get_reference_sql
from rookery.llm import components, jaccard_join, jobs
from rookery.llm.jaccard_join import (
    adaptive_prefixes,
    jaccard_components,
    jaccard_links,
)
from tests.llm.corpora import apply_random_edits, generate_text
from tests.support.compare import assert_rows


def build_shingle_sets(texts: dict, width: int = 5) -> dict[int, set]:
    words = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    return {
        d: {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1)) if w}
        for d, w in words.items()
    }


def brute_force(texts: dict, percent: int = 80, width: int = 5) -> list[tuple]:
    shingles = build_shingle_sets(texts, width)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and b not in clusters[a]:
            overlap = len(shingles[a] & shingles[b])
            if 100 * overlap >= percent * (
                len(shingles[a]) + len(shingles[b]) - overlap
            ):
                clusters.update(
                    dict.fromkeys(merged := clusters[a] | clusters[b], merged)
                )
    return [(doc_id, len(shingles[doc_id]), min(clusters[doc_id])) for doc_id in texts]


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (50, 1)])
def test_components_match_brute_force(documents, corpus, percent, width):
    assert_rows(
        jaccard_components(documents(corpus), percent / 100, width),
        brute_force(corpus, percent, width),
    )


def test_links_match_brute_force(documents, corpus, monkeypatch):
    monkeypatch.setattr(jaccard_join, "POSTINGS_PER_SALT", 2)
    sets = build_shingle_sets(corpus)
    candidates = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in candidates
    }
    links = {
        pair: float(score)
        for pair, score in similarities.items()
        if score >= Fraction(4, 5)
    }
    canonical = {
        d: min(other for other in sets if sets[other] == sets[d]) if sets[d] else d
        for d in sets
    }
    expected_pairs = [
        (a, b, score)
        for (a, b), score in links.items()
        if (canonical[a], canonical[b]) == (a, b)
    ]
    assert 0 < len(expected_pairs) < len(links)

    pairs, members = jaccard_links(documents(corpus))
    assert_rows(pairs, expected_pairs)
    assert_rows(
        members,
        [
            (d, len(sets[d]), canonical[d], sum(d in pair for pair in links))
            for d in sets
        ],
    )


def test_all_null_ids_yield_no_links_or_members(frame):
    pairs, members = jaccard_links(
        frame("doc_id long, text string, a string", [(None, "some text", "clash")] * 2)
    )
    assert pairs.isEmpty() and members.isEmpty()


def test_large_table_plan_handles_large_cluster_with_outliers(
    documents, monkeypatch, as_if_large
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 10)
    monkeypatch.setattr(jaccard_join, "POSTINGS_PER_SALT", 16)
    rng = random.Random(3)
    original = generate_text(rng, 150)
    variants = [
        original,
        apply_random_edits(rng, original, 2),
        apply_random_edits(rng, original, 4),
    ]
    texts = {
        n: apply_random_edits(rng, rng.choice(variants), rng.randrange(1, 5))
        for n in range(200)
    }
    expected = brute_force(texts)
    assert 1 < len({component for _, _, component in expected}) < 150
    assert_rows(jaccard_components(documents(texts)), expected)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(documents):
    words = [f"w{n}" for n in range(60_004)]
    spans = {
        1: (0, 14),
        2: (0, 12),
        3: (100, 123),
        4: (100, 119),
        5: (0, 60_004),
        6: (0, 48_004),
        7: (12_001, 60_004),
    }
    texts = {
        doc_id: " ".join(words[start:stop]) for doc_id, (start, stop) in spans.items()
    }
    expected = [
        (1, 10, 1),
        (2, 8, 1),
        (3, 19, 3),
        (4, 15, 4),
        (5, 60_000, 5),
        (6, 48_000, 5),
        (7, 47_999, 7),
    ]
    assert_rows(jaccard_components(documents(texts)), expected)


def test_prefix_extends_only_over_low_frequency_shingles(frame):
    frequencies = {
        1: [2] * 100,
        2: [2] * 21 + [5000] * 79,
        3: [2] * 23 + [5000] * 77,
        4: [2] * 79,
    }
    rows = [
        (doc_id, 100, n, count)
        for doc_id, counts in frequencies.items()
        for n, count in enumerate(counts)
    ]
    prefixes = adaptive_prefixes(
        frame("doc_id long, size long, shingle long, frequency long", rows),
        Fraction(4, 5),
    )
    assert_rows(
        prefixes.groupBy("doc_id", "matches").count(),
        [(1, 8, 28), (2, 1, 21), (3, 3, 23)],
    )


def test_job_matches_reference_sql(spark, sample_dir, sample_sql):
    assert_rows(
        jobs.jaccard_join(spark, sample_dir),
        sample_sql(get_reference_sql(jobs.jaccard_join)),
    )
