import random

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from rookery.llm.pieces import TOKENIZER_FILE
from rookery.runtime import materialize
from tests.support.compare import assert_rows, collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=6)) for _ in range(count)
    )


def test_each_stage_removes_its_target_defects_and_preserves_clean_documents(
    spark, frame, data_dir, tokenizer_dir
):
    clean = {n: f"{words(n, 60)}\n{words(100 + n, 60)}" for n in range(12)}
    dirty = {
        20: "too short",
        21: None,
        22: clean[0],
        23: f"{words(1, 58)}\n{words(200, 40)}",
        24: clean[2].replace("\n", " "),
        25: f"{words(300, 70)}<{words(3, 55)}>{words(301, 70)}",
    }
    texts = {
        n: f"{text}\nAll rights reserved {2000 + n}" for n, text in clean.items()
    } | dirty
    rows = [(n, text, "en", "host", text and len(text)) for n, text in texts.items()]
    extra_columns = {
        "kept": lit("mine"),
        "row": lit(1),
        "n_tokens": lit(None).cast("string"),
    }
    frame(SCHEMA, [*rows, rows[0], (None, clean[5], None, None, None)]).withColumns(
        extra_columns
    ).write.parquet(f"{data_dir}/documents.parquet")

    expected_changes = [
        {**clean, 20: None},
        {22: None, 23: words(200, 40)},
        {24: None},
        {25: f"{words(300, 70)}<>{words(301, 70)}"},
    ]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), stage_changes in zip(corpus_pipeline.STAGES, expected_changes):
        result = materialize(stage(spark, docs, str(data_dir)))
        texts = {n: text for n, text in (texts | stage_changes).items() if text}
        assert result.dtypes == docs.dtypes
        assert_rows(
            docs := result,
            [
                (n, text, "en", "host", len(text), "mine", 1, None)
                for n, text in texts.items()
            ],
        )

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    packed = corpus_pipeline.run(spark, str(data_dir))
    assert collect_sorted_rows(packed.select("doc_id", "n_tokens")) == [
        (n, len(tokenizer.encode(text))) for n, text in texts.items()
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_table(spark, frame, name):
    assert dict(corpus_pipeline.STAGES)[name](spark, frame(SCHEMA, []), "").isEmpty()
