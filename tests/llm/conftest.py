import os
from pathlib import Path

import duckdb
import pytest

from tests.llm.corpora import generate_mixed_corpus


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that creates a multi-partition DataFrame from texts keyed by document ID."""
    return lambda texts: frame("doc_id long, text string", texts.items()).repartition(3)


@pytest.fixture(scope="session")
def corpus() -> dict[int, str | None]:
    return generate_mixed_corpus(seed=1)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_sql(sample_dir):
    """Yield a function that runs DuckDB SQL on the sample documents."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        yield lambda sql: conn.sql(sql).fetchall()


@pytest.fixture(scope="session")
def sample_texts(sample_sql) -> dict[int, str]:
    return dict(sample_sql("SELECT doc_id, text FROM documents"))
