"""Tests that billing validation shuffles only candidate duplicates."""

from baseload.operators.billing_checks import with_load_status
from tests.compare import values
from tests.volumes import get_max_input_rows, make_bill_from_id_ranges


def test_duplicates_are_counted_without_full_shuffle(cluster_like):
    bill_df = make_bill_from_id_ranges(
        cluster_like, range(5000), range(0, 5000, 100), range(1)
    )
    validated_df = with_load_status(bill_df, "KeyValueDB")

    assert get_max_input_rows("Exchange", validated_df) < 500
    status_counts_df = validated_df.groupBy("status").sum("copies")
    assert values(status_counts_df, "*") == [("accepted", 5000), ("repeat", 51)]
