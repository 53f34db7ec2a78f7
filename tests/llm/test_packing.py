import random
from collections import defaultdict
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st

from rookery.llm import jobs, packing
from rookery.llm.packing import best_fit, fill_bins, pack_documents
from tests.support.compare import assert_rows, collect_sorted_rows

SCHEMA = "doc_id long, n_tokens long, source string, cluster long"
BITS = st.sampled_from([0, 1, 2, 4])


@given(st.lists(st.tuples(st.integers(1, 10), BITS, BITS), min_size=1, max_size=40))
def test_best_fit_selects_fullest_compatible_bin(items):
    bins, expected = [], []
    for length, source, cluster in items:
        used = [sum(item[0] for item in bin_items) for bin_items in bins] + [0]
        candidate_bins = [
            n
            for n, bin_items in enumerate(bins)
            if used[n] + length <= 10
            and not any(source & s or cluster & c for _, s, c in bin_items)
        ]
        best_bin = max(candidate_bins, key=used.__getitem__, default=len(bins))
        bins += [[]] * (best_bin == len(bins))
        bins[best_bin].append((length, source, cluster))
        expected.append((best_bin, used[best_bin]))
    assert list(best_fit(items, capacity=10)) == expected


def test_skips_conflicting_bins_and_splits_long_documents(frame):
    rows = [
        (1, 9, "a", 1),
        (2, 8, "b", 2),
        (3, 6, "c", 3),
        (4, 1, "a", 2),
        (5, 21, None, None),
    ]
    rows += [(6, 0, None, None), (7, None, None, None)]
    expected = [
        (1, 0, 9, 0, 0),
        (2, 0, 8, 1, 0),
        (5, 0, 10, 2, 0),
        (5, 10, 10, 3, 0),
        (3, 0, 6, 4, 0),
    ]
    expected += [
        (4, 0, 1, 4, 6),
        (5, 20, 1, 0, 9),
        (6, 0, 0, None, None),
        (7, 0, 0, None, None),
    ]
    assert_rows(pack_documents(frame(SCHEMA, rows), 10), expected)


def test_fill_bins_places_tokens_according_to_plan(frame):
    docs = frame(
        "doc_id long, token_ids array<int>",
        [(1, [1, 2, 3, 4, 5]), (2, [6, 7, 8]), (3, []), (4, None)],
    )
    plan = pack_documents(
        docs.selectExpr("*", "array_size(token_ids) AS n_tokens"),
        4,
        source=None,
        cluster=None,
    )
    assert_rows(fill_bins(plan, docs), [(0, [1, 2, 3, 4]), (1, [6, 7, 8, 5])])


def test_per_source_limit_allows_multiple_documents_per_bin(frame):
    packed = pack_documents(
        frame(SCHEMA, [(n, 1, "only", 0) for n in range(9)]),
        10,
        cluster=None,
        per_source=3,
    )
    assert_rows(packed.groupBy("bin_id").count(), [(0, 3), (1, 3), (2, 3)])


def test_packs_multiple_pools_with_source_and_cluster_skew(frame, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_POOL", 300)
    rng = random.Random(8)
    rows = [
        (
            n,
            rng.randrange(1, 150),
            f"s{rng.choice([0, n % 17, n % 19])}",
            rng.choice([-1, n, n]),
        )
        for n in range(1500)
    ]
    placements = collect_sorted_rows(pack_documents(frame(SCHEMA, rows), 100))
    assert placements == collect_sorted_rows(
        pack_documents(frame(SCHEMA, rows[::-1]).repartition(4), 100)
    )
    assert [row[:3] for row in placements] == [
        (n, start, min(100, size - start))
        for n, size, *_ in rows
        for start in range(0, size, 100)
    ]

    bins = defaultdict(list)
    for doc_id, _, length, bin_id, offset in placements:
        bins[bin_id].append((offset, length, *rows[doc_id][2:]))
    for offsets, lengths, sources, clusters in (
        zip(*sorted(bin_items)) for bin_items in bins.values()
    ):
        assert list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= 100
        assert len(set(sources)) == len(set(clusters)) == len(lengths)
    assert sum(row[1] for row in rows) / (100 * len(bins)) > 0.97


def test_job_packs_every_token(spark, sample_dir):
    packed_counts = (
        jobs.best_fit_packing(spark, sample_dir).groupBy("doc_id").sum("n_tokens")
    )
    assert_rows(
        packed_counts,
        collect_sorted_rows(
            jobs.token_counts(spark, sample_dir).select("doc_id", "n_tokens")
        ),
    )


def test_job_packs_near_duplicates_and_identical_blank_texts_in_separate_bins(
    spark, frame, data_dir
):
    # Synthetic data: three near-duplicates, two identical blank texts, an unrelated text and a null.
    body = " ".join(f"word{n}" for n in range(60))
    texts = [
        f"{body} one",
        f"{body} two",
        f"{body} three",
        " \n ",
        " \n ",
        "nothing like the others",
        None,
    ]
    rows = [(n, text, f"source {n}") for n, text in enumerate(texts)]
    frame("doc_id long, text string, source string", rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    bins = dict(
        collect_sorted_rows(
            jobs.best_fit_packing(spark, str(data_dir)).select("doc_id", "bin_id")
        )
    )
    assert len({bins[0], bins[1], bins[2]}) == 3 and bins[3] != bins[4]
    assert bins.pop(6) is None and len(bins) == 6 and len(set(bins.values())) == 3
