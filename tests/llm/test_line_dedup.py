import random

import pytest

from rookery.llm import jobs, line_dedup
from rookery.llm.line_dedup import remove_similar_lines
from tests.llm.corpora import apply_random_edits, generate_text
from tests.support.compare import assert_rows


def brute_force(texts: dict, percent: int = 80) -> list[tuple]:
    seen, result = set(), []
    for doc_id in sorted(texts):
        lines, removed = (texts[doc_id] or "").split("\n"), []
        for line_number, line in enumerate(lines):
            if words := frozenset(line.encode().lower().split()):
                if any(
                    (100 + percent) * len(words & other)
                    >= percent * (len(words) + len(other))
                    for other in seen
                ):
                    removed.append(line_number)
                seen.add(words)
        deduplicated_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        result.append((doc_id, texts[doc_id] and deduplicated_text, removed))
    return result


@pytest.mark.parametrize("percent", [80, 50])
def test_matches_brute_force(documents, corpus, percent):
    assert_rows(
        remove_similar_lines(documents(corpus), percent / 100),
        brute_force(corpus, percent),
    )


@pytest.mark.parametrize(("cell_lines", "window"), [(4, 256), (16_384, 1)])
def test_second_pass_finds_duplicates_missed_by_first_pass(
    documents, monkeypatch, cell_lines, window
):
    monkeypatch.setattr(line_dedup, "LINES_PER_CELL", cell_lines)
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_CANDIDATES", cell_lines)
    monkeypatch.setattr(line_dedup, "FIRST_PASS_WINDOW", window)
    rng = random.Random(4)
    common = generate_text(rng, 20)
    texts = {
        n: f"{apply_random_edits(rng, common, rng.randrange(1, 5))}\n{generate_text(rng, 12, vocabulary=12)}"
        for n in range(250)
    }
    assert_rows(remove_similar_lines(documents(texts)), brute_force(texts))


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(documents):
    texts = {
        1: "a b c d\nA b c d e\n\nb c d e\nc d e",
        2: "p q r",
        3: "p q r s\nr  q p p",
    }
    expected = [(1, "a b c d\n\nc d e", [1, 3]), (2, "p q r", []), (3, "p q r s", [1])]
    assert_rows(remove_similar_lines(documents(texts)), expected)


def test_very_long_lines_are_verified_by_word_overlap(documents):
    words = [f"w{n}" for n in range(30_000)]
    texts = {
        n: " ".join(words[start:stop])
        for n, (start, stop) in enumerate([(0, 9000), (1001, 10_001), (2001, 11_001)])
    }
    assert_rows(
        remove_similar_lines(documents(texts)).drop("text"),
        [(0, []), (1, []), (2, [0])],
    )


def test_job_matches_brute_force_on_sample(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, text, len(removed))
        for doc_id, text, removed in brute_force(sample_texts)
    ]
    assert_rows(jobs.line_dedup(spark, sample_dir), expected)
