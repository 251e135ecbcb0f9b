from collections.abc import Callable, Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS
from tollcast.llm.tables import read_documents
from tollcast.llm.tokenizer_files import resolve_tokenizer_path
from tollcast.session import literal_frame


@pytest.fixture(scope="session")
def documents(spark: SparkSession) -> Callable[[Sequence], DataFrame]:
    """Return a factory that builds documents from texts (ids start at 0) or `(doc_id, text, lang, source)` tuples."""

    def build_documents(rows: Sequence) -> DataFrame:
        rows = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        return literal_frame(
            spark, [(*row, "en", "web")[:4] for row in rows], DOCUMENTS_SCHEMA
        )

    return build_documents


@pytest.fixture(scope="session")
def odd_docs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    literal_frame(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def sample_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir)


@pytest.fixture(scope="session")
def byte_bpe() -> Path:
    return resolve_tokenizer_path("byte_bpe_50k.json")
