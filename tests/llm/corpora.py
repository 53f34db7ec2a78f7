"""Small test corpora. All texts, URLs and vectors here are synthetic."""

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "one",
    "One\tTWO  three",
    "one two three",
    "it's they'll've I'M 'quoted' don't'",
    "a\x00b \x00 \x1c\x1d c\x7f",
    "no break em　wide   x\u0085 y    z",
    "日本語のテキストは空白なしで続きます" * 12,
    "émoji 🙂🙃 Ünïcödé İß � ￿ ՘֋1\U00011de0 ½²",
    "before <|endoftext|> after<|endoftext|><|endoftext|>  <|endoftext|",
    "12345 678.90 #*$%&|<> 1st",
    "a" * 700,
    "ab" * 300 + " " + "ab" * 300,
    " " * 400 + "x" + "\n" * 300,
    "the same five words here " * 30,
    "a line\na line\n\n \na line\r\nA LINE",
]


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 2000) -> str:
    return " ".join(
        f"w{int(vocabulary ** rng.random())}é"[: rng.choice((9, 9, -1))]
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"new{rng.randrange(50)}"
        ] * rng.randrange(1, 3)
    return " ".join(words)


def generate_mixed_corpus(seed: int, num_originals: int = 40) -> dict[int, str | None]:
    """Generate texts by ID: originals, exact duplicates, near-duplicate chains, shared passages and each edge case twice."""
    rng = random.Random(seed)
    passages = [generate_text(rng, num_words) for num_words in (8, 12, 25, 70)]
    texts = []
    for _ in range(num_originals):
        lines = [
            generate_text(rng, rng.randrange(1, 45)) for _ in range(rng.randrange(1, 7))
        ] + rng.sample(passages, rng.randrange(2))
        text = "\n".join(rng.sample(lines, len(lines)))
        for _ in range(rng.choice((1, 1, 2, 7))):
            texts.append(text)
            text = apply_random_edits(rng, text, rng.randrange(4))
    texts += EDGE_CASE_TEXTS * 2
    return dict(zip(rng.sample(range(-50, 5000), len(texts)), texts))
