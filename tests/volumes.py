"""Helpers to measure physical plan row counts and generate billing data for volume tests."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tests.builders import bill, line


def make_bill_from_id_ranges(spark: SparkSession, *id_ranges: range) -> DataFrame:
    """Build a one-unit billing line per ID in each range; overlapping ranges produce duplicates."""
    ids_df = spark.createDataFrame(
        [(n,) for id_range in id_ranges for n in id_range], "line_id long"
    )
    return ids_df.crossJoin(bill(spark, [line(0, 1)]).drop("line_id").hint("broadcast"))


def get_max_input_rows(operator_name: str, df: DataFrame) -> int:
    """Execute the DataFrame and return the max input rows of an operator, e.g. Exchange or Sort."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    replanned_df = df.select("*")
    replanned_df.collect()
    nodes = _walk_plan(replanned_df._jdf.queryExecution().executedPlan())
    return max(
        (
            _count_output_rows(node)
            for node in nodes
            if node.nodeName() == operator_name
        ),
        default=0,
    )


def _get_children(node: JavaObject) -> list[JavaObject]:
    return [node.children().apply(index) for index in range(node.children().size())]


def _walk_plan(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    for child in _get_children(node):
        yield from _walk_plan(child)


def _count_output_rows(node: JavaObject) -> int:
    for metric_name in ("numOutputRows", "shuffleRecordsWritten"):
        if node.metrics().contains(metric_name):
            return node.metrics().apply(metric_name).value()
    return sum(map(_count_output_rows, _get_children(node)))
