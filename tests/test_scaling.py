"""Test scalability: predicate pushdown, minimal shuffling and skew handling."""

import re

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, spark_partition_id

from baseload import Evaluation
from baseload.operators import recommend, series
from baseload.operators.joins import join_lookup, join_salted
from baseload.operators.lines import filter_evaluation_lines, filter_to_period
from baseload.operators.ordering import explode_range, split_into_ordered_slices
from baseload.plans.catalog import discover_queries
from baseload.plans.inputs import InputTables
from tests.builders import MONTH
from tests.compare import assert_same_rows, collect_rows, run_reference_sql, values


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_executed_bill_scans(df: DataFrame, capsys) -> list[str]:
    """Execute the DataFrame and return the billing table scan nodes in its final plan."""
    df.collect()
    tree, *nodes = get_query_plan(df, capsys).split("\n\n")
    scan_ids = re.findall(
        r"Scan parquet +(\(\d+\))", tree.partition("== Initial Plan ==")[0]
    )
    return [
        n
        for n in nodes
        if n.lstrip().startswith(tuple(scan_ids)) and "billing_lines" in n
    ]


def get_max_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_recommendation_scans_bill_once_with_predicate_pushdown(
    spark, small_dir, capsys
):
    tables = InputTables(spark, small_dir)
    account = filter_to_period(tables.lines(), MONTH).first().account_id
    lines_df = filter_evaluation_lines(
        tables["billing_lines"], Evaluation(MONTH, account=account)
    )
    blocks_df = recommend.recommended_blocks(lines_df, tables.offers(), MONTH)
    plan = get_query_plan(blocks_df, capsys)

    (scan,) = get_executed_bill_scans(blocks_df, capsys)
    for pushed_filter in (
        f"EqualTo(line_item_usage_account_id,{account})",
        "EqualTo(product_servicecode,KeyValueDB)",
        "GreaterThanOrEqual(line_item_usage_start_date,2020-01-01T00:00)",
        "LessThan(line_item_usage_start_date,2020-01-31T00:00)",
    ):
        assert pushed_filter in scan
    assert "resource_id" not in scan and "delivered_at" not in scan
    assert not any(
        node_type in plan for node_type in ("Python", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize(
    "name",
    [
        "recommendation_report",
        "billed_price_recommendation",
        "recommendation_requests",
        "recommendation_peak_mode",
        "recommendation_savings",
        "recommendation_backtest",
        "best_offer_plan",
        "block_value_curve",
        "forecast_recommendation",
        "rolling_recommendation",
        "window_length_sensitivity",
        "level_confidence_interval",
        "multi_year_purchase_schedule",
    ],
)
def test_query_scans_bill_once(spark, small_dir, capsys, monkeypatch, name):
    df_class, step_dfs = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: step_dfs.append(df) or original_checkpoint(df),
    )
    step_dfs.append(discover_queries()[name](spark, small_dir))
    assert sum(len(get_executed_bill_scans(df, capsys)) for df in step_dfs) == 1


def test_offer_join_distributes_skewed_sku_across_partitions(cluster_like):
    cluster_like.conf.set("spark.sql.shuffle.partitions", "40")
    usage_df = cluster_like.range(4000).selectExpr(
        "string(id) AS account_id", "string(if(id % 2 = 0, 0, id % 70)) AS sku"
    )
    offers_df = cluster_like.range(100).selectExpr(
        "string(id div 2) AS sku", "id AS ratecode"
    )
    joined_df = recommend.with_offers(usage_df, offers_df)

    columns = "account_id", "sku", "ratecode"
    assert values(joined_df, *columns) == values(
        usage_df.join(offers_df, "sku", "left"), *columns
    )
    assert get_max_partition_share(joined_df) < 0.1


def test_series_has_one_entry_per_day_regardless_of_line_count(spark):
    lines_df = spark.range(500_000).selectExpr(
        "'a' AS account_id",
        "'home-1' AS region",
        "'reads' AS usage_type",
        "string(id % 7) AS sku",
        "TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(0, 0, int(id % 43200)) AS started_at",
        "decimal(1) AS amount",
    )
    (row,) = collect_rows(series.build_series_usage(lines_df, MONTH))
    assert (len(row["days"]), len(row["hours"]), sum(row["hours"])) == (
        30,
        720,
        500_000 * 10_000,
    )


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(cluster_like, capsys):
    cluster_like.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    cluster_like.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    cluster_like.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = cluster_like.range(0, 40_000, 1, 8).selectExpr(
        "id", "if(id % 4 = 0, id, 0) AS sku"
    )
    lookup_df = cluster_like.range(1000).groupBy(expr("id div 2 AS sku")).count()
    totals_df = (
        join_lookup(facts_df, lookup_df, "sku").groupBy("sku").sum("id", "count")
    )
    baseline_df = (
        facts_df.join(lookup_df, "sku", "left").groupBy("sku").sum("id", "count")
    )

    assert_same_rows(collect_rows(totals_df), collect_rows(baseline_df))
    assert "skew=true" in get_query_plan(totals_df, capsys)
    assert "skew=true" not in get_query_plan(baseline_df, capsys)


def test_lookup_join_does_not_match_null_keys(spark):
    df = spark.createDataFrame([(None, 1), ("x", 2)], "sku string, price int")
    assert values(join_lookup(df.select("sku"), df, "sku"), "*") == [
        (None, None),
        ("x", 2),
    ]


def test_salted_join_distributes_hot_key_and_preserves_rows(cluster_like):
    facts_df = cluster_like.range(3000).selectExpr(
        "id", "if(id < 2900, null, id) AS key"
    )
    lookup_df = (
        facts_df.select("key").distinct().withColumn("copy", explode(lit([1, 2])))
    )
    joined_df = join_salted(facts_df, lookup_df, ["key"], "id", rows_per_salt=50)

    assert values(joined_df, "id", "copy") == [
        (i, copy) for i in range(3000) for copy in (1, 2)
    ]
    assert get_max_partition_share(joined_df) < 0.3


def test_sliced_running_totals_match_unsliced_window(cluster_like):
    df = cluster_like.range(2000).selectExpr(
        "id", "if(id % 10 = 0, id % 7, null) AS key"
    )
    sliced_df = split_into_ordered_slices(df, ["key"], [desc("id")], weight=col("id"))
    slice_cumsum = F.sum("id").over(
        Window.partitionBy("key", "slice_no").orderBy(desc("id"))
    )
    group_cumsum = F.sum("id").over(Window.partitionBy("key").orderBy(desc("id")))

    result_df = sliced_df.withColumn("sum", col("weight_before") + slice_cumsum)
    assert values(result_df, "id", "sum") == values(
        df.withColumn("sum", group_cumsum), "id", "sum"
    )
    assert max(values(sliced_df.groupBy("slice_no").count(), "count")) < (600,)


def test_explode_range_distributes_large_range_across_partitions(cluster_like):
    bounds_df = cluster_like.createDataFrame([(1, 5000), (7, 7)], "low long, high long")
    exploded_df = explode_range(bounds_df, "low", "high", "number", chunk=64)

    assert values(exploded_df, "number") == sorted((n,) for n in [7, *range(1, 5001)])
    assert get_max_partition_share(exploded_df) < 0.3


@pytest.mark.parametrize(
    "name",
    ["region_price_ranking", "fair_share_coverage", "usage_cost_as_of", "idle_spells"],
)
def test_results_match_reference_without_broadcast_or_ansi_mode(
    cluster_like, awkward_dir, name
):
    cluster_like.conf.set("spark.sql.ansi.enabled", "false")
    result_df = discover_queries()[name](cluster_like, awkward_dir)
    assert_same_rows(collect_rows(result_df), run_reference_sql(awkward_dir, name))
