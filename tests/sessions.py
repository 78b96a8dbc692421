"""Helpers for temporarily overriding Spark session config and capturing file scan and shuffle metrics."""

from contextlib import contextmanager


@contextmanager
def changed_settings(spark, changed):
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def capture_file_scans(spark):
    """Capture (description, rows read) for each Parquet scan in the block. The yielded list is populated on exit."""
    return _capture_row_counts(spark, "Scan parquet", "number of output rows")


def capture_shuffles(spark):
    """Like ``capture_file_scans``, but capture (description, records written) for each shuffle."""
    return _capture_row_counts(spark, "Exchange", "shuffle records written")


@contextmanager
def _capture_row_counts(spark, node_name, metric_name):
    store = spark._jsparkSession.sharedState().statusStore()
    row_counts = []
    seen_ids = set()

    def to_list(scala_seq):
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    def get_last_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            store.executionsList().last().executionId()
            if store.executionsCount()
            else -1
        )

    previous_execution_id = get_last_execution_id()
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield row_counts
    for execution_id in range(previous_execution_id + 1, get_last_execution_id() + 1):
        entries = store.executionMetrics(execution_id).mkString("|").split("|")
        metric_values = dict(entry.split(" -> ", 1) for entry in entries if entry)
        for node in to_list(store.planGraph(execution_id).allNodes()):
            for metric in (
                to_list(node.metrics()) if node.name().startswith(node_name) else ()
            ):
                accumulator_id = str(metric.accumulatorId())
                if (
                    metric.name() == metric_name
                    and accumulator_id in metric_values.keys() - seen_ids
                ):
                    seen_ids.add(accumulator_id)
                    row_counts.append(
                        (
                            node.desc(),
                            int(metric_values[accumulator_id].replace(",", "")),
                        )
                    )
