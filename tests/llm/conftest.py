import pytest
from pyspark.sql import DataFrame, SparkSession
from tiktoken import Encoding

from milepost.llm.tables import BYTE_BPE_FILE, CorpusTables, resolve_tokenizer_path
from milepost.llm.token_counts import load_byte_bpe
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, with_clashing_columns


@pytest.fixture(scope="session")
def corpus(spark: SparkSession, sample_tables: str) -> CorpusTables:
    return CorpusTables(spark, sample_tables)


@pytest.fixture(scope="session")
def sample_rows(corpus: CorpusTables) -> list[tuple[int, str]]:
    return [tuple(row) for row in corpus.documents.select("doc_id", "text").collect()]


@pytest.fixture(scope="session")
def odd_documents(spark: SparkSession) -> DataFrame:
    """Return `EDGE_CASE_ROWS` as a DataFrame, with extra columns whose names collide with operator columns."""
    return with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_documents(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def tokenizer() -> Encoding:
    return load_byte_bpe(resolve_tokenizer_path(BYTE_BPE_FILE))
