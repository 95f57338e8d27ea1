"""Corpus fixtures shared across test modules."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import documents, make_edge_case_documents


@pytest.fixture(scope="session")
def odd(spark: SparkSession) -> DataFrame:
    return make_edge_case_documents(spark)


@pytest.fixture(scope="session")
def nothing(spark: SparkSession) -> DataFrame:
    return documents(spark, {})


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    columns = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))
