import pytest

from pricelens.llm.tables import TABLE_SCHEMAS
from tests.llm.corpus import EDGE_CASE_TEXTS


def write_tables(spark, data_dir, **rows_by_table):
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame(rows_by_table.get(name, []), schema).coalesce(
            1
        ).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    """Directory in which every corpus table is empty."""
    return write_tables(spark, tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    """Directory of corpus tables with two copies of each edge-case text and some nulls in the other columns."""
    texts = list(enumerate(EDGE_CASE_TEXTS * 2))
    urls = [
        None,
        "",
        "org/",
        "://",
        "x://ORG",
        "x://a.ORG/?q=/es/",
        "http://Example.org/en/12#x",
        "a://b://com/de/",
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            (
                doc_id,
                text,
                ["en", None, "xx"][doc_id % 3],
                ["web", None][doc_id % 2],
                None,
            )
            for doc_id, text in texts
        ],
        labels=[(doc_id, [1, 0, None][doc_id % 3]) for doc_id, _ in texts],
        pages=list(enumerate(urls)),
    )
