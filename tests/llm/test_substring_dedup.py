import hashlib
import random
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rookery.llm import jobs, substring_dedup, suffix_array
from rookery.llm.segments import split_into_segments
from rookery.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import generate_text
from tests.support.compare import assert_rows


def brute_force(texts: dict, length: int) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[offset : offset + length] for offset in range(len(data) - length + 1)
        ]
        mask = bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                mask[offset : offset + length] = b"\1" * length
        seen.update(windows)
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), mask.__getitem__)
            if removed
        ]
        result[doc_id] = [(run[0], run[-1] + 1) for run in runs], bytes(
            b for b, removed in zip(data, mask) if not removed
        )
    return result


def run_substring_dedup(docs, **options) -> dict:
    rows = remove_repeated_substrings(docs, **options).collect()
    return {
        row.doc_id: ([tuple(span) for span in row.removed_spans], bytes(row.kept_bytes))
        for row in rows
    }


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"ab" * 7, b"\xff", b"a" * 19]), max_size=30
    ).map(b"".join),
    st.integers(8, 70),
)
def test_suffixes_are_sorted_up_to_given_depth(data, depth):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "_SUFFIXES_AT_ONCE", 5)
        order = suffix_array.sort_suffixes(data, depth).tolist()
    assert sorted(order) == list(range(len(data)))
    prefixes = [data[offset : offset + depth].ljust(depth, b"\0") for offset in order]
    assert prefixes == sorted(prefixes)


def test_segmentation_is_independent_of_other_texts_in_batch():
    rng = random.Random(0)
    text = (generate_text(rng, 20_000) + "z" * 40_000).encode()
    single = split_into_segments([text], 50)
    batched = split_into_segments([b"z" * 777, b"", text, b"z" * 49], 50)
    text_segments = slice(batched.counts[0], batched.counts[:3].sum())
    assert (batched.starts[text_segments] - 777).tolist() == single.starts.tolist()
    assert batched.anchors[text_segments].tolist() == single.anchors.tolist()
    assert single.windows.sum() == len(text) - 49


@pytest.mark.parametrize("length", [9, 50])
def test_matches_brute_force(documents, corpus, length):
    assert run_substring_dedup(documents(corpus), length=length) == brute_force(
        corpus, length
    )


def test_matches_brute_force_with_skewed_anchors_and_long_texts(
    documents, corpus, monkeypatch, as_if_large
):
    monkeypatch.setattr(substring_dedup, "MAX_SEGMENTS_PER_ANCHOR", 2)
    monkeypatch.setattr(substring_dedup, "SEGMENTS_PER_SHARD", 200)
    rng = random.Random(2)
    common = "a notice that is exactly fifty-two bytes long, yes. "
    long_text = generate_text(rng, 150_000)
    texts = {
        **corpus,
        **{
            6000
            + n: f"{generate_text(rng, 9)}{common}{n}{common}{generate_text(rng, 9)}"
            for n in range(60)
        },
    }
    texts |= {7000: long_text, 7001: long_text[1000:9000] + "|" + long_text[-50:]}
    assert run_substring_dedup(documents(texts)) == brute_force(texts, 50)


def test_min_length_is_exact_and_within_document_repeats_are_kept(documents):
    substring = "".join(map(chr, range(65, 115)))
    texts = {
        1: f"{substring}-{substring}",
        2: f"({substring[:49]})",
        3: f"<{substring}{substring}>",
        4: substring[:25],
        5: substring[25:],
    }
    unchanged = {doc_id: ([], text.encode()) for doc_id, text in texts.items()}
    assert run_substring_dedup(documents(texts)) == {
        **unchanged,
        3: ([(1, 101)], b"<>"),
    }


def test_whole_characters_aligns_spans_to_utf8_boundaries(documents):
    substring = "".join(map(chr, range(65, 115)))
    texts = {1: f"Ĥ{substring}é", 2: f"xä{substring}èy"}
    assert run_substring_dedup(documents(texts))[2] == ([(2, 54)], b"x\xc3\xa8y")
    assert run_substring_dedup(documents(texts), whole_characters=True)[2] == (
        [(1, 55)],
        b"xy",
    )


def test_job_matches_brute_force_on_sample(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            size := len(sample_texts[doc_id].encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force(sample_texts, 50).items()
    ]
    assert_rows(jobs.substring_dedup(spark, sample_dir), expected)
