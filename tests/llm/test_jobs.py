"""End-to-end tests for the corpus jobs and pipeline."""

import pytest

import corpus_pipeline
from pricelens.cli import main
from pricelens.llm import queries, statements
from pricelens.llm.tables import TABLE_SCHEMAS
from pricelens.schema import column_names
from pricelens.session import run_concurrently
from tests.compare import get_snapshot_path, rows, values
from tests.llm.conftest import write_tables
from tests.llm.corpus import assert_matches_sql, by_id
from tests.tables import read_rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.near_duplicates, statements.NEAR_DUPLICATES_SQL),
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
        (queries.deduplicated_lines, statements.DEDUPLICATED_LINES_SQL),
    ],
    ids=["near duplicates", "urls", "lines"],
)
def test_job_matches_reference_sql(spark, sample_dir, odd_corpus, job, sql):
    for data_dir in (sample_dir, odd_corpus):
        assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    "job", [*[getattr(queries, name) for name in queries.__all__], corpus_pipeline.run]
)
def test_job_handles_edge_case_and_empty_tables(spark, odd_corpus, empty_corpus, job):
    edge_case_df, empty_df = run_concurrently(
        spark, lambda: job(spark, odd_corpus), lambda: job(spark, empty_corpus)
    )
    assert (
        edge_case_df.dtypes == empty_df.dtypes
        and rows(edge_case_df)
        and not rows(empty_df)
    )


def test_jobs_run_from_the_command_line(spark, small_dir, out):
    arguments = [
        "url_verdicts",
        "--data-dir",
        small_dir,
        "--output-dir",
        str(out),
        "--show",
        "0",
    ]
    assert main(arguments, spark, {"url_verdicts": queries.url_verdicts}) == 0
    assert spark.read.parquet(
        str(get_snapshot_path(spark, out / "url_verdicts"))
    ).count() == len(read_rows(small_dir, "pages"))


def test_each_stage_processes_previous_stage_output(spark, small_dir, tmp_path, out):
    docs = [
        doc | {"source": "web" if doc["doc_id"] % 5 else "books"}
        for doc in read_rows(small_dir, "documents")
    ]
    original = max(
        (doc for doc in docs if doc["text"].count("\n") > 9),
        key=lambda doc: len(set(doc["text"].split())),
    )
    passage = max(original["text"].split("\n"), key=len)
    # Synthetic cases: no letters, an unknown script, a duplicated passage, and a copy with different whitespace.
    whitespace_variant = original["text"].replace(" ", "  ")
    synthetic_texts = [
        "12 34",
        "Ο καιρός είναι καλός σήμερα",
        f"{passage}\nThe end of it.",
        whitespace_variant,
    ]
    docs += [
        original | {"doc_id": 1000 + index, "text": text}
        for index, text in enumerate(synthetic_texts)
    ]

    packed_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents=docs), str(out)
    )
    stage_dfs = [
        spark.read.parquet(str(get_snapshot_path(spark, out / name)))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == column_names(TABLE_SCHEMAS["documents"]) for df in stage_dfs
    )
    language_filtered, trimmed, deduplicated = map(by_id, stage_dfs[:3])
    assert (
        {doc["doc_id"] for doc in docs if len(doc["text"]) > 100}
        <= language_filtered.keys()
        == trimmed.keys()
    )
    assert not {1000, 1001} & language_filtered.keys()
    assert (trimmed[1002]["text"], trimmed[1002]["n_chars"]) == ("The end of it.", 14)
    assert original["doc_id"] in deduplicated and 1003 not in deduplicated
    sampled_ids = values(stage_dfs[3], "doc_id")
    assert set(sampled_ids) < deduplicated.keys() and len(set(sampled_ids)) < len(
        sampled_ids
    )
    assert values(packed_df.filter("piece = 0"), "doc_id") == sampled_ids
