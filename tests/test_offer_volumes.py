"""Tests that offer comparisons do not broadcast price or fee tables."""

import pytest

from baseload.plans.catalog import discover_queries
from tests.builders import price_file, rates_with_breakevens, write_tables
from tests.volumes import get_max_input_rows


@pytest.mark.parametrize("name", ["offer_changes", "text_order_repricing"])
def test_per_sku_tables_are_not_broadcast(cluster_like, tmp_path, name):
    cluster_like.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    rates = [
        rate
        for sku in range(100)
        for rate in rates_with_breakevens(0.5, sku=f"S{sku}-")
    ]
    data_dir = write_tables(
        tmp_path, {"price_list": rates, "price_files": [price_file(1, 0, rates)]}
    )

    changes_df = discover_queries()[name](cluster_like, data_dir)
    assert (
        get_max_input_rows("BroadcastExchange", changes_df) <= 1
    ), "at most the newest file's id"
