import pytest

from tests.llm.corpora import documents, make_edge_case_rows, with_clashing_columns
from tests.support import data_dir


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd-corpus") / "documents.parquet")
    with_clashing_columns(documents(spark, make_edge_case_rows())).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(params=["sf0.01", "odd"])
def corpus_dir(request):
    return data_dir(request.param)
