"""Document and vocabulary fixtures. TOKENIZER_DIR points to the directory containing the tokenizer files."""

import pytest

from starloom.llm.queries import PIECE_MODEL
from starloom.llm.vocabularies import tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents


@pytest.fixture(scope="session")
def piece_model() -> str:
    return tokenizer_file(PIECE_MODEL)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents(spark, EDGE_CASE_TEXTS)


@pytest.fixture(scope="session")
def scattered(spark):
    """Return a session with no auto-broadcast, no partition coalescing and very small Arrow batches."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }.items():
        session.conf.set(name, value)
    return session
