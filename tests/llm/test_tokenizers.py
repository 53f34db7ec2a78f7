import base64
import hashlib
import json
import random
import struct
import tracemalloc
from contextlib import closing

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rookery.llm import jobs, token_counts
from rookery.llm.bpe import Codec, decode, encode, load_vocabulary
from rookery.llm.pieces import RANKS_FILE, SPLIT_PATTERN, TOKENIZER_FILE
from rookery.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from tests.llm.corpora import generate_text
from tests.support.compare import assert_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "à",
    "'",
    "s",
    "ll",
    "a",
    "é",
    "7",
    ".",
    "\x1c",
    "<|endoftext|>",
    "the",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=12
    ).map("".join),
    min_size=1,
    max_size=30,
)


def load_tiktoken_encoding(path) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))


@pytest.fixture(scope="module")
def counter(tokenizer) -> TokenCounter:
    return TokenCounter(tokenizer.to_str(), find_single_token_strings(tokenizer))


@pytest.fixture(scope="module")
def encoding(tokenizer_dir) -> tiktoken.Encoding:
    return load_tiktoken_encoding(tokenizer_dir / RANKS_FILE)


@pytest.fixture(scope="module")
def codec(tokenizer_dir):
    with closing(Codec(load_vocabulary(str(tokenizer_dir / RANKS_FILE)))) as bpe_codec:
        yield bpe_codec


@pytest.fixture(scope="module")
def texts(corpus) -> dict:
    return {
        **corpus,
        9000: generate_text(random.Random(7), 200_000),
        9001: "xy" * 50_000,
    }


@settings(deadline=None)
@given(TEXTS)
def test_counts_match_reference_tokenizer(counter, tokenizer, inputs):
    assert counter.count(pa.array(inputs, pa.binary())).tolist() == [
        len(tokenizer.encode(text).ids) for text in inputs
    ]


def test_counts_match_reference_for_one_and_two_byte_chars_across_batches_and_slabs(
    counter, tokenizer, monkeypatch
):
    monkeypatch.setattr(token_counts, "SLAB_BYTES", 10_000)
    inputs = [f"a{c}b {c}{c}'ll 1{c}.\n{c}  {c}" for c in map(chr, range(0x800))]
    batches = [
        pa.array(inputs[start : start + 100], pa.binary())
        for start in range(0, len(inputs), 100)
    ]
    counts = [
        count
        for batch_counts in counter.count_batches(batches)
        for count in batch_counts
    ]
    assert counts == [len(tokenizer.encode(text).ids) for text in inputs]


def test_counting_large_batch_has_bounded_peak_memory(counter):
    batch = pa.array([b"the cat sat on a mat " * 100] * 12_000)
    tracemalloc.start()
    try:
        counts = counter.count(batch)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert counts.tolist() == [601] * 12_000
    assert peak < 2.5 * batch.nbytes


@settings(deadline=None, max_examples=60)
@given(TEXTS)
def test_encoding_matches_tiktoken_and_round_trips(codec, encoding, inputs):
    (ids,) = codec.encode(pa.array(inputs, pa.binary()))
    assert ids.to_pylist() == [encoding.encode_ordinary(text) for text in inputs]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in inputs]


@pytest.mark.parametrize(
    "letters",
    [
        "日本語のテキストは空白なしで続きます",
        "ภาษาไทยไมมชองวาง",
        "thequickénfoxüjz",
        "#*=→…",
    ],
)
def test_long_unspaced_words_are_merged_in_database(
    codec, encoding, monkeypatch, letters
):
    monkeypatch.setitem(vars(codec), "_long_word_encoder", None)
    rng = random.Random(8)
    inputs = [
        f"a {''.join(rng.choices(letters, k=length))} b"
        for length in (85, 86, 256, 257, 20_000)
    ]
    (ids,) = codec.encode(pa.array(inputs, pa.binary()))
    assert ids.to_pylist() == [encoding.encode_ordinary(text) for text in inputs]


def test_count_tokens_handles_edge_cases_and_long_texts(
    documents, texts, tokenizer, tokenizer_dir
):
    result = count_tokens(documents(texts), str(tokenizer_dir / TOKENIZER_FILE)).drop(
        "text"
    )
    assert_rows(
        result,
        [
            (n, len(tokenizer.encode(text or "", add_special_tokens=False)))
            for n, text in texts.items()
        ],
    )


def test_single_token_strings_exclude_tokens_unreachable_by_merges(tokenizer):
    config = json.loads(tokenizer.to_str()) | {"added_tokens": []}
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    config["model"] |= {
        "vocab": vocabulary,
        "merges": [["a", "b"], ["b", "c"], ["a", "bc"]],
    }
    single_tokens = find_single_token_strings(Tokenizer.from_str(json.dumps(config)))
    assert single_tokens == set(vocabulary) - {"abc"}
    assert TokenCounter(json.dumps(config), single_tokens).count(
        pa.array([b"abc", b"bc"])
    ).tolist() == [2, 1]


def test_rejects_tokenizer_with_normalizer(documents, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents({}), str(tokenizer_dir / "word_bpe_49k.json"))


@pytest.mark.parametrize("ranks", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_cases_and_long_texts_round_trip(documents, texts, tokenizer_dir, ranks):
    vocabulary = load_vocabulary(str(tokenizer_dir / ranks))
    reference = load_tiktoken_encoding(tokenizer_dir / ranks)
    expected = [
        (n, reference.encode_ordinary(text or ""), (text or "").encode())
        for n, text in texts.items()
    ]
    assert_rows(
        decode(encode(documents(texts), vocabulary), vocabulary).drop("text"), expected
    )


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids(codec):
    assert codec.decode(pa.array([None, []], pa.list_(pa.int32()))).to_pylist() == [
        b"",
        b"",
    ]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([[1, 60_000]], pa.list_(pa.int32())))


def test_jobs_match_tiktoken_on_sample(spark, sample_dir, sample_texts, encoding):
    ids = {n: encoding.encode_ordinary(text) for n, text in sample_texts.items()}
    counts = [
        (n, len(text.encode()), len(ids[n]), len(ids[n]) > 512)
        for n, text in sample_texts.items()
    ]
    assert_rows(jobs.token_counts(spark, sample_dir), counts)
    digests = [
        (
            n,
            len(ids[n]),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (struct.pack(f"<{len(ids[n])}I", *ids[n]), text.encode())
            ),
        )
        for n, text in sample_texts.items()
    ]
    assert_rows(jobs.bpe_round_trip(spark, sample_dir), digests)
