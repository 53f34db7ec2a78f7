"""Quality rules built from column expressions: per-document text statistics and per-host boilerplate removal."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from rookery.llm.frames import (
    WORD,
    Workspace,
    left_join_as_struct,
    let,
    deduplicate_by_id,
    text_or_empty,
    with_struct_fields,
    remove_lines_at,
)
from rookery.operators.joins import lookup_join

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for removing boilerplate lines and rejecting documents.

    A line is removed if it occurs in more than ``max_line_docs`` distinct documents of a host, regardless of
    host size. A document must have at least ``min_words`` before and after removal, lose at most
    ``max_removed_percent`` of its words, and have at most ``max_repeat_percent`` of them in repeated windows.

    If ``max_line_percent`` is above 0, lines that occur in at most that percentage of a host's documents are kept.
    This threshold scales with host size, so it leaves boilerplate on large hosts.
    """

    max_line_docs: int = 10
    max_line_percent: float = 0
    min_words: int = 10
    max_removed_percent: float = 50
    max_repeat_percent: float = 20


def apply_quality_rules(
    docs: DataFrame, host_col: str = "source", limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text`` and evaluate the quality rules for each document.

    Adds the fields of ``compute_text_stats``, computed before line removal, and:

    * ``base_failed``: too few words, or too many in repeated windows;
    * ``n_removed_lines`` and ``n_removed_words``;
    * ``depleted``: line removal dropped too many words or left too few;
    * ``kept``: neither failed nor depleted.

    Lines are compared using ``normalized_lines``; blank lines are always kept. Documents with identical text
    count once, so a repeatedly fetched page is left to deduplication. Null is treated as a separate host. Null
    text is treated as empty and fails, and text with no lines removed is returned unchanged. Rows with a null
    id are dropped, the rest are deduplicated by id, and added columns replace existing ones of the same name.
    """
    docs = deduplicate_by_id(docs)
    with Workspace(docs.sparkSession) as workspace:
        lines = workspace.write(hash_lines(docs, host_col))
        frequent_lines = workspace.write(find_frequent_lines(lines, limits, workspace))
        boilerplate = lookup_join(
            lines, frequent_lines, "line", "left_semi", spread_by=["doc_id"]
        )
        per_doc = boilerplate.groupBy("doc_id").agg(
            collect_list("number").alias("lines"), F.sum("words").alias("words")
        )
        removals = Workspace(docs.sparkSession).write(per_doc)

    joined, struct_name = left_join_as_struct(
        with_struct_fields(docs, compute_text_stats(text_or_empty())), removals
    )
    removal = col(struct_name)
    n_words = col("n_words")
    n_removed = coalesce(removal["words"], lit(0))
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    depleted = (n_removed > 0) & (
        (n_words - n_removed < limits.min_words)
        | (100 * n_removed > limits.max_removed_percent * n_words)
    )
    cleaned_text = let(
        split("text", "\n"),
        lambda all_lines: remove_lines_at(all_lines, removal["lines"]),
    )
    output_columns = {
        "text": when(removal.isNotNull(), cleaned_text).otherwise(col("text")),
        "base_failed": base_failed,
        "n_removed_lines": coalesce(array_size(removal["lines"]), lit(0)).cast("long"),
        "n_removed_words": n_removed,
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }
    return joined.withColumns(output_columns).drop(struct_name)


def compute_text_stats(text: Column) -> Column:
    """Return a struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    A line is a duplicate if it contains a word and equals an earlier line. A word is repeated if it lies in a
    five-word window that occurs at least twice in the text. Windows are compared by 64-bit hash.
    """
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def build_stats(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": let(
                nonblank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": let(_window_hashes(words), _count_words_in_repeats),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(regexp_extract_all(text, lit(WORD), 0), build_stats)


def normalized_lines(text: Column) -> Column:
    """Split text into trimmed, lowercase lines, collapsing whitespace and replacing each digit sequence with 0."""
    spaced = regexp_replace(lower(text), r"[\x09\x0B-\x0D]", " ")
    digits_masked = regexp_replace(spaced, "[0-9]+", "0")
    return transform(
        split(regexp_replace(digits_masked, "  +", " "), "\n"), lambda line: trim(line)
    )


def hash_lines(docs: DataFrame, host_col: str) -> DataFrame:
    """Return one narrow row per non-blank line. ``line`` holds the hashes of its host and normalized text."""
    text = text_or_empty()
    hashed = docs.select(
        "doc_id",
        xxhash64(host_col).alias("host"),
        xxhash64(text).alias("content"),
        "text",
    )
    lines = hashed.select(
        "doc_id",
        "host",
        "content",
        posexplode(normalized_lines(text)).alias("number", "form"),
    )
    n_words = octet_length("form") - octet_length(replace("form", lit(" "))) + 1
    line_key = struct("host", xxhash64("form").alias("form"))
    nonblank_lines = lines.filter(col("form") != "")
    return nonblank_lines.select(
        "doc_id", "content", "number", line_key.alias("line"), n_words.alias("words")
    )


def find_frequent_lines(
    lines: DataFrame, limits: QualityLimits, workspace: Workspace
) -> DataFrame:
    """Return each ``line`` from ``hash_lines`` that exceeds both ``max_line_docs`` and ``max_line_percent``.

    The distinct count shuffles by document first, and per-host counts are attached with a salted join,
    so neither a hot line nor a hot host causes task skew.
    """
    host = col("line.host").alias("host")
    doc_count = count_distinct("content")
    per_line = lines.groupBy("line").agg(doc_count.alias("docs"))
    frequent = workspace.write(
        per_line.filter(col("docs") > limits.max_line_docs).select("*", host)
    )
    if not limits.max_line_percent:
        return frequent.select("line")

    # The percentage threshold exceeds the absolute one only for large hosts, which are few.
    threshold = limits.max_line_percent * zeroifnull("host_docs")
    per_host = lines.groupBy(host).agg(doc_count.alias("host_docs"))
    large_hosts = workspace.write(
        per_host.filter(threshold > 100 * limits.max_line_docs)
    )
    return (
        lookup_join(frequent, large_hosts, "host", spread_by=["line"])
        .filter(100 * col("docs") > threshold)
        .select("line")
    )


def _window_hashes(words: Column) -> Column:
    def hash_windows(hashes: Column) -> Column:
        heads = F.slice(hashes, 1, greatest(size(hashes) - (REPEAT_WINDOW - 1), lit(0)))
        return transform(
            heads,
            lambda head, i: xxhash64(
                head, *(hashes[i + n] for n in range(1, REPEAT_WINDOW))
            ),
        )

    return let(transform(words, lambda word: xxhash64(word)), hash_windows)


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by repeated windows.

    Sorting makes duplicate windows adjacent. Each contributes five words, or fewer if the next one overlaps it.
    """

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    sorted_windows = sort_array(
        transform(
            windows, lambda value, i: struct(value.alias("hash"), i.alias("start"))
        )
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    return when(
        has_repeats, let(let(sorted_windows, find_repeat_starts), count_covered_words)
    ).otherwise(0)
