"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpus import DOC_SCHEMA, EDGE_CASE_DOCUMENTS
from zonewatt.llm.tokens import Tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file()


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(EDGE_CASE_DOCUMENTS, DOC_SCHEMA).coalesce(2)


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory):
    """An empty table read from disk, so that the optimizer cannot tell it is empty."""
    path = f"{tmp_path_factory.mktemp('empty')}/documents.parquet"
    spark.createDataFrame([], DOC_SCHEMA).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """A session with small Arrow batches and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
