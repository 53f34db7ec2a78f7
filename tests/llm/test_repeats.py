from collections import Counter

import pytest

from rookery.llm import packed, repeats
from rookery.llm.repeats import count_repeated_keys, locate_repeated_keys
from rookery.llm.words import hashed_words
from tests.support.compare import assert_rows


@pytest.mark.parametrize("fan_out", [4096, 4], ids=["one step", "three steps"])
def test_locates_and_counts_all_repeated_words(documents, corpus, monkeypatch, fan_out):
    monkeypatch.setattr(packed, "FAN_OUT", fan_out)
    doc_words = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in corpus.items()
    }
    counts = Counter(word for words in doc_words.values() for word in words)
    positions = {
        doc_id: [i for i, word in enumerate(words) if counts[word] > 1]
        for doc_id, words in doc_words.items()
    }
    expected = [(doc_id, indices) for doc_id, indices in positions.items() if indices]

    args = documents(corpus), hashed_words, 50 * repeats.KEYS_PER_BUCKET
    assert_rows(locate_repeated_keys(*args), expected)
    assert_rows(
        count_repeated_keys(*args),
        [(doc_id, len(indices)) for doc_id, indices in expected],
    )
