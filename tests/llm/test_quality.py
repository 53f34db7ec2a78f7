import random
import re
from collections import Counter, defaultdict
from importlib.resources import files

from pyspark.sql.functions import spark_partition_id

from rookery.llm import jobs
from rookery.llm.frames import Workspace
from rookery.llm.quality import (
    QualityLimits,
    apply_quality_rules,
    find_frequent_lines,
    hash_lines,
)
from tests.llm.corpora import generate_text
from tests.support.compare import assert_rows, get_physical_plan

SCHEMA = "doc_id long, text string, source string"


def compute_quality_metrics(text: str) -> tuple:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    counts = (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def brute_force(rows: list[tuple], limits: QualityLimits) -> list[tuple]:
    def normalize_line(line: str) -> tuple:
        return tuple(re.sub("[0-9]+", "0", line.lower()).encode().split())

    texts_by_host_line = defaultdict(set)
    texts_by_host = defaultdict(set)
    for _, text, host in rows:
        for line in filter(normalize_line, (text or "").split("\n")):
            texts_by_host_line[host, normalize_line(line)].add(text)
            texts_by_host[host].add(text)
    result = []
    for doc_id, text, host in rows:
        max_docs = max(
            limits.max_line_docs,
            limits.max_line_percent * len(texts_by_host[host]) / 100,
        )
        lines, metrics = (text or "").split("\n"), compute_quality_metrics(text or "")
        removed = [
            line
            for line in lines
            if len(texts_by_host_line[host, normalize_line(line)]) > max_docs
        ]
        n_removed_words = sum(len(normalize_line(line)) for line in removed)
        depleted = n_removed_words > 0 and (
            metrics[0] - n_removed_words < 10 or 2 * n_removed_words > metrics[0]
        )
        cleaned = text and "\n".join(line for line in lines if line not in removed)
        result.append(
            (
                doc_id,
                cleaned,
                host,
                *metrics,
                len(removed),
                n_removed_words,
                depleted,
                not metrics[-1] and not depleted,
            )
        )
    return result


def letters(number: int) -> str:
    return str(number).translate(str.maketrans("0123456789", "abcdefghij"))


def test_matches_brute_force(frame, corpus, at_any_size):
    rng = random.Random(5)
    long_text = generate_text(rng, 40_000)
    rows = [
        (doc_id, text, rng.choice(["hot", "hot", "other", None]))
        for doc_id, text in corpus.items()
    ]
    rows.append((9000, f"{long_text}\n{long_text[:5000]}", "hot"))
    rows += [
        (9100 + n, f"{long_text[:100]}\n{generate_text(rng, n)}", None)
        for n in range(40)
    ]
    limits = QualityLimits(max_line_docs=3, max_line_percent=8)
    expected = brute_force(rows, limits)
    assert {(row[-3] > 0, row[-1]) for row in expected} == {
        (True, True),
        (True, False),
        (False, True),
        (False, False),
    }
    assert_rows(apply_quality_rules(frame(SCHEMA, rows), limits=limits), expected)


def test_removes_lines_only_above_per_host_frequency_limit(frame):
    def make_page(number: int, host: str) -> tuple:
        body = " ".join(f"{letters(number)}-{letters(word)}" for word in range(10))
        return number, f"{body}\n Page  {number}\tOF 99 ", host

    rows = [make_page(n, "eleven") for n in range(11)] + [
        make_page(n, "ten") for n in range(20, 30)
    ]
    rows += [(n, make_page(99, "")[1], "copies") for n in range(40, 60)]
    grouped = apply_quality_rules(frame(SCHEMA, rows)).groupBy(
        "source", "n_removed_lines", "n_removed_words", "kept"
    )
    assert_rows(
        grouped.count(),
        [
            ("eleven", 1, 4, True, 11),
            ("ten", 0, 0, True, 10),
            ("copies", 0, 0, True, 20),
        ],
    )


def test_default_line_limit_is_independent_of_host_size(frame, at_any_size):
    # The pages and their boilerplate notice are synthetic.
    notice = " ".join(f"notice-{letters(word)}" for word in range(15))

    def make_page_text(number: int) -> str:
        body = " ".join(f"{letters(number)}-{letters(word)}" for word in range(10))
        return (
            body
            + f"\n{notice}" * (number < 11)
            + "\nin ten pages" * (11 <= number < 21)
        )

    pages = [
        (make_page_text(n), host)
        for host, size in {"large": 4000, "small": 30}.items()
        for n in range(size)
    ]
    result = apply_quality_rules(
        frame(SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(pages)])
    )
    expected = [
        ("large", 15, False, 11),
        ("large", 0, True, 3989),
        ("small", 15, False, 11),
        ("small", 0, True, 19),
    ]
    assert_rows(result.groupBy("source", "n_removed_words", "kept").count(), expected)


def test_applies_higher_of_count_and_percent_limits_per_host(frame, at_any_size):
    # host -> (total documents, documents with the footer)
    hosts = {
        "small": (5, 3),
        "limits equal": (20, 3),
        "at the share": (30, 3),
        "above the share": (30, 4),
    }
    pages = [
        (letters(n) + "\nfooter" * (n < footers), host)
        for host, (size, footers) in hosts.items()
        for n in range(size)
    ]
    docs = frame(SCHEMA, [(doc_id, *page) for doc_id, page in enumerate(pages)])
    result = apply_quality_rules(
        docs, limits=QualityLimits(max_line_docs=2, max_line_percent=10)
    )
    expected = [
        ("small", 3),
        ("limits equal", 3),
        ("at the share", 0),
        ("above the share", 4),
    ]
    assert_rows(result.groupBy("source").sum("n_removed_lines"), expected)


def test_frequent_lines_of_skewed_host_are_spread_across_partitions(
    spark, frame, configure, as_if_large
):
    configure({"spark.sql.adaptive.enabled": "false"})
    template = "\n".join(map(letters, range(400)))
    docs = frame(
        SCHEMA, [(n, f"page {letters(n)}\n{template}", "hot") for n in range(6)]
    )
    limits = QualityLimits(max_line_docs=2, max_line_percent=50)
    with Workspace(spark) as workspace:
        frequent = find_frequent_lines(hash_lines(docs, "source"), limits, workspace)
        partition_sizes = Counter(
            row.task
            for row in frequent.select(spark_partition_id().alias("task")).collect()
        )
    assert partition_sizes.total() == 400 and max(partition_sizes.values()) < 200


def test_keeps_documents_exactly_at_word_count_and_repetition_limits(frame):
    repeated = "a b c d e x a b c d e "
    texts = [
        " ".join("abcdefghi"),
        " ".join("abcdefghij"),
        *(repeated + " ".join(map(str, range(n))) for n in (38, 39)),
    ]
    result = apply_quality_rules(
        frame(SCHEMA, [(n, text, "host") for n, text in enumerate(texts)])
    )
    expected = [(9, 0, False), (10, 0, True), (49, 10, False), (50, 10, True)]
    assert_rows(result.select("n_words", "n_repeat_words", "kept"), expected)


def test_job_metrics_match_reference_sql_without_python_udfs(
    spark, sample_dir, sample_sql
):
    result = jobs.quality_rules(spark, sample_dir)
    sql = (files("rookery.llm") / "sql" / "quality_figures.sql").read_text()
    assert_rows(result.select(result.columns[:7]), sample_sql(sql))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
