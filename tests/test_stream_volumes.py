"""Test that a billing micro-batch shuffles only potential duplicates, within or across batches."""

from baseload.streaming.usage import HourlyUsageStream
from tests.compare import values
from tests.volumes import get_max_input_rows, make_bill_from_id_ranges


def test_deduplication_shuffles_only_potential_duplicates(
    cluster_like, tmp_path, monkeypatch
):
    job = HourlyUsageStream(cluster_like, str(tmp_path))
    appended_dfs = []
    original_append = job.seen.append
    monkeypatch.setattr(
        job.seen,
        "append",
        lambda df, n: appended_dfs.append(df) or original_append(df, n),
    )
    job.apply(make_bill_from_id_ranges(cluster_like, range(5000)), 0)
    job.apply(
        make_bill_from_id_ranges(cluster_like, range(4980, 10_000), range(4990, 5010)),
        1,
    )
    job.apply(make_bill_from_id_ranges(cluster_like), 2)

    assert get_max_input_rows("Exchange", appended_dfs[1]) < 500
    assert values(job.result(), "units", "line_count") == [(10_000, 10_000)]
