"""Edge case tests for every operator: empty tables, null and duplicate IDs, and column name conflicts."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest
from pyspark.sql.functions import array, col, length, lit

from rookery.llm.bpe import encode, load_vocabulary
from rookery.llm.embedding_dedup import embedding_components
from rookery.llm.frames import deduplicate_by_id
from rookery.llm.jaccard_join import jaccard_components
from rookery.llm.line_dedup import remove_similar_lines
from rookery.llm.packing import pack_texts
from rookery.llm.pieces import RANKS_FILE, TOKENIZER_FILE, resolve_tokenizer_path
from rookery.llm.quality import apply_quality_rules
from rookery.llm.sharding import assign_shards
from rookery.llm.substring_dedup import remove_repeated_substrings
from rookery.llm.token_counts import count_tokens
from rookery.llm.warc import read_warc, write_warc
from rookery.runtime import new_temp_path, create_small_dataframe
from tests.support.compare import assert_rows

CONFLICTING_COLUMNS = (
    "_spare_0 _spare_1 _salt a b bucket cluster component_id content count digest fresh kept kept_bytes length line "
    "n_repeated n_tokens n_words number payload removed_lines removed_spans row shard size slot token_ids vector x.y"
).split()
TEXT = "one two three four five six seven eight nine ten eleven"
IDS = [505, 734, 1115, 1440, 1936, 2237, 3598, 3624, 5193, 3478, 22216]


def archived(docs):
    path = new_temp_path(docs.sparkSession, "archive")
    write_warc(
        docs.withColumnsRenamed({"doc_id": "page_id", "text": "html", "source": "url"}),
        path,
    )
    return read_warc(docs.sparkSession, path).select("page_id", "refers_to")


def embedded(docs):
    return embedding_components(
        docs.withColumns(
            {
                "vec_id": col("doc_id"),
                "label": lit(0),
                "embedding": array(length("text")),
            }
        )
    )


OPERATORS = {
    "warc": (archived, [(1, 2), (2, None), (3, None)]),
    "sharding": (
        lambda docs: assign_shards(docs, 1).select("shard", "slot"),
        [(0, 0), (0, 1), (0, 2)],
    ),
    "substrings": (
        lambda docs: remove_repeated_substrings(docs).select("doc_id", "kept_bytes"),
        [(1, TEXT.encode()), (2, b""), (3, b"")],
    ),
    "quality": (
        lambda docs: apply_quality_rules(docs).select("doc_id", "n_words", "kept"),
        [(1, 11, True), (2, 11, True), (3, 0, False)],
    ),
    "token counts": (
        lambda docs: count_tokens(docs, resolve_tokenizer_path(TOKENIZER_FILE)).select(
            "doc_id", "n_tokens"
        ),
        [(None, 11), (1, 11), (1, 11), (2, 11), (3, 0)],
    ),
    "packing": (
        lambda docs: pack_texts(docs, resolve_tokenizer_path(TOKENIZER_FILE)),
        [(1, 0, 11, 0, 0), (2, 0, 11, 1, 0), (3, 0, 0, None, None)],
    ),
    "jaccard join": (jaccard_components, [(1, 7, 1), (2, 7, 1), (3, 0, 3)]),
    "embeddings": (embedded, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]),
    "bpe": (
        lambda docs: encode(
            docs, load_vocabulary(resolve_tokenizer_path(RANKS_FILE))
        ).select("doc_id", "token_ids"),
        [(None, IDS), (1, IDS), (1, IDS), (2, IDS), (3, [])],
    ),
    "lines": (
        lambda docs: remove_similar_lines(docs).select(
            "doc_id", "text", "removed_lines"
        ),
        [(1, TEXT, []), (2, "", [0]), (3, None, [])],
    ),
}

TABLES = {
    "odd": [
        (None, TEXT, None),
        (1, TEXT, None),
        (1, TEXT, None),
        (2, TEXT, "host"),
        (3, None, None),
    ],
    "empty": [],
}


@pytest.fixture(scope="module")
def runs(spark):
    """Run every operator on both tables concurrently, since each run uses only one core."""

    def run_operator(name: str, table: str):
        docs = create_small_dataframe(
            spark.newSession(), TABLES[table], "doc_id int, text string, source string"
        )
        operator, _ = OPERATORS[name]
        return operator(
            docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("in the way")))
        ).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            case: pool.submit(run_operator, *case)
            for case in product(OPERATORS, TABLES)
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_null_and_duplicate_ids_with_conflicting_columns(runs, name):
    _, expected = OPERATORS[name]
    assert_rows(runs[name, "odd"].result(), expected)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_yields_no_rows(runs, name):
    assert_rows(runs[name, "empty"].result(), [])


def test_deduplicate_by_id_keeps_row_with_min_text(frame):
    docs = frame(
        "doc_id long, text string, source string",
        [(1, "b", "x"), (1, "a", "z"), (1, "a", "y"), (2, "c", None)],
    )
    assert_rows(deduplicate_by_id(docs), [(1, "a", "y"), (2, "c", None)])
