from random import Random

import pytest
from pyspark.sql import functions as F

from pricelens.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from pricelens.llm.line_runs import HASH_COLUMNS, LineHashStore
from tests.compare import values
from tests.llm.corpus import documents


def plain(texts):
    first_doc_ids, results = {}, []
    for doc_id, text in enumerate(texts):
        keyed_lines = [
            (line, line.encode().strip().lower().decode()) for line in text.split("\n")
        ]
        retained = [
            line
            for line, key in keyed_lines
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained),
                len(keyed_lines),
                len(keyed_lines) - len(retained),
            )
        )
    return results


def collect_dedup_results(deduped_df):
    return values(deduped_df, "doc_id", "text", "n_lines", "n_dropped")


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    templates = [
        "long line {}",
        "  LONG line {}\r",
        "Ärgerlich {}",
        "ärgerlich {}",
        "ééééééé {}",
        "",
    ]
    return [
        "\n".join(rng.choice(templates).format(rng.randrange(60)) for _ in range(6))
        for _ in range(100)
    ]


@pytest.mark.parametrize("batches", [1, 5])
def test_result_is_independent_of_batch_count(spark, texts, batches):
    assert collect_dedup_results(
        deduplicate_lines(documents(spark, texts), batches=batches)
    ) == plain(texts)


def test_reopened_store_resumes_compacts_and_handles_replayed_batch(
    spark, texts, tmp_path
):
    docs, levels = documents(spark, texts), []
    for start in (0, 25, 25, 50, 75):
        store = LineHashStore(
            spark, str(tmp_path / "it's seen"), buckets=3 + start, fan_in=2 + start
        )
        batch = docs.filter(F.col("doc_id").between(start, start + 24))
        assert (
            collect_dedup_results(deduplicate_lines(batch, store, batches=1))
            == plain(texts)[start : start + 25]
        )
        levels.append([run.level for run in store.runs])
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    hashes = [pair for run in store.runs for pair in values(run.rows, *HASH_COLUMNS)]
    assert (
        len(hashes) == len(set(hashes))
        and spark.catalog.listTables(pattern="line_run_*") == []
    )


def test_stored_runs_are_merged_without_a_shuffle(spark, texts, tmp_path):
    deduplicate_lines(
        documents(spark, texts),
        LineHashStore(spark, str(tmp_path), buckets=3),
        batches=2,
    )
    older, newer = (run.rows for run in LineHashStore(spark, str(tmp_path)).runs)
    plan = (
        newer.join(older.hint("merge"), HASH_COLUMNS, "left_anti")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    line = "a line that is long"
    data = [
        (1, f"{line}\n{line}"),
        (1, line),
        (2, f"{line}\nb"),
        (2, f"{line}\nb"),
        (2, f"c\n{line}"),
        (None, line),
    ]
    docs = spark.createDataFrame([*data, (3, None)], "doc_id int, text string")
    docs = docs.withColumns(
        {name: F.lit(name) for name in ("lines", "dropped", "row", "version")}
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes and set(
        values(deduped_df, "lines", "row")
    ) == {("lines", "row")}
    expected = [
        (None, line),
        (1, line),
        (1, f"{line}\n{line}"),
        (2, "b"),
        (2, "b"),
        (2, "c"),
        (3, ""),
    ]
    assert values(deduped_df, "doc_id", "text") == expected
