"""Test stored tables, input tables and scratch space."""

from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from baseload import schemas
from baseload.sources import scratch
from baseload.sources.revised import MergeOnReadTable
from baseload.sources.stored import Partitioning, StoredTable
from baseload.sources.tables import read_table
from tests.builders import make_df
from tests.compare import values

SCHEMA = schemas.struct(day=schemas.DATE, note=schemas.STRING)
MONDAY = date(2020, 1, 6)
SUNDAY = date(2020, 1, 12)
NEXT_MONDAY = date(2020, 1, 13)


@pytest.fixture
def notes(spark):
    return lambda *pairs: make_df(
        spark, [{"day": day, "note": note} for day, note in pairs], SCHEMA
    )


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: StoredTable(
        spark, str(tmp_path), SCHEMA, Partitioning.by_week("day")
    )


def test_overwrites_only_affected_partitions(open_table, notes):
    table = open_table()
    table.replace(notes((MONDAY, "old"), (NEXT_MONDAY, "kept"), (None, "old")))
    unchanged_dirs = table.folders([NEXT_MONDAY.isoformat()])
    snapshot_df = table.read()

    changes_df = notes((SUNDAY, "new"), (None, "new"))
    table.replace_partitions(table.partitions_of(changes_df), changes_df, progress=7)

    reopened = open_table()
    assert values(reopened.read(), "note") == [("kept",), ("new",), ("new",)]
    assert (reopened.progress, reopened.folders([NEXT_MONDAY.isoformat()])) == (
        7,
        unchanged_dirs,
    )
    assert values(snapshot_df, "note") == [("kept",), ("old",), ("old",)]


def test_interrupted_write_leaves_table_unchanged(
    open_table, notes, stopped_after, tmp_path
):
    open_table().replace(notes((MONDAY, "first")))
    with stopped_after(0):
        open_table().replace(notes((MONDAY, "lost")))
    table = open_table()
    table.append(notes((MONDAY, "second")))

    assert values(table.read(), "note") == [("first",), ("second",)]
    dirs_on_disk = {str(file.parent) for file in tmp_path.rglob("*.parquet")}
    assert set(table.unused_folders()) == dirs_on_disk - set(table.folders()) != set()


def test_compaction_preserves_rows_and_progress(open_table, notes):
    table = open_table()
    for batch_id, day in enumerate([MONDAY, SUNDAY, NEXT_MONDAY]):
        table.append(notes((day, str(batch_id))), progress=batch_id)
    partitions, changes_df = table.last_change()
    assert (partitions, values(changes_df, "note")) == (
        [NEXT_MONDAY.isoformat()],
        [("2",)],
    )
    table.compact(max_folders=1)

    assert (len(table.folders()), table.progress) == (2, 2)
    assert values(table.read(), "note") == [("0",), ("1",), ("2",)]


def test_rejects_commit_from_stale_writer(open_table, notes):
    writer, stale_writer = open_table(), open_table()
    writer.append(notes((MONDAY, "first")))
    with pytest.raises(FileExistsError):
        stale_writer.append(notes((MONDAY, "second")))


def test_rejects_schema_or_partitioning_mismatch(spark, open_table, notes, tmp_path):
    df = notes((MONDAY, "first"))
    open_table().replace(df)
    with pytest.raises(
        schemas.SchemaError, match="day is string, not date; note is missing"
    ):
        open_table().append(df.selectExpr("note AS day"))
    with pytest.raises(schemas.SchemaError, match="another table"):
        StoredTable(spark, str(tmp_path), SCHEMA, Partitioning.by_hash("note")).append(
            df
        )
    with pytest.raises(schemas.SchemaError, match="another table"):
        StoredTable(
            spark, str(tmp_path), SCHEMA[:1], Partitioning.by_week("day")
        ).replace(df)


def test_reads_table_by_name_or_path(spark, open_table, notes, tmp_path):
    table = open_table()
    table.replace(notes((MONDAY, "x")))
    table.read().createOrReplaceTempView("notes")
    for source in (str(tmp_path), table.folders()[0], "notes"):
        assert values(read_table(spark, source, SCHEMA), "day", "note") == [
            (MONDAY, "x")
        ]


def test_reads_timestamps_as_utc_and_optionally_casts_doubles_to_decimal(
    spark, tmp_path
):
    timestamp = datetime(2020, 3, 8, 2, 30)
    path = str(tmp_path / "bill.parquet")
    pq.write_table(
        pa.table({"Amount": [1.25], "started": [timestamp.replace(tzinfo=UTC)]}), path
    )
    required_schema = schemas.struct(amount=schemas.AMOUNT, started=schemas.TIMESTAMP)
    df = read_table(spark, path, required_schema, round_numbers=True)
    assert values(df, *required_schema.names) == [(Decimal("1.25"), timestamp)]
    with pytest.raises(schemas.SchemaError, match="amount is double"):
        read_table(spark, path, required_schema)


def test_merge_on_read_returns_latest_revision_per_group(
    spark, notes, tmp_path, stopped_after
):
    def write_revision(days, *rows):
        table = MergeOnReadTable(spark, str(tmp_path), SCHEMA, ["day"])
        table.replace_groups(
            notes(*((day, "") for day in days)), notes(*rows), table.version
        )
        return table

    write_revision(
        [MONDAY, SUNDAY, None],
        (MONDAY, "kept"),
        (SUNDAY, "ended"),
        (None, "a"),
        (None, "b"),
    )
    write_revision([None, NEXT_MONDAY], (None, "c"), (NEXT_MONDAY, "added"))
    with stopped_after(0):
        write_revision([MONDAY], (MONDAY, "lost"))
    table = write_revision([None, SUNDAY], (None, "d"), (None, "d"))
    expected = [("added",), ("d",), ("d",), ("kept",)]

    assert values(read_table(spark, str(tmp_path)), "note") == expected
    table.compact(max_changes=1)
    assert (values(table.stored.read(), "note"), table.progress) == (expected, 2)


def make_stub_session(master: str, configured_dir: str | None) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_DIR_KEY: configured_dir}
    )


def test_scratch_space_falls_back_to_local_dir_only_in_local_mode():
    assert (
        scratch.get_shared_folder(make_stub_session("yarn", "hdfs:/shared/"))
        == "hdfs:/shared"
    )
    assert Path(scratch.get_shared_folder(make_stub_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_folder(make_stub_session("yarn", None))
