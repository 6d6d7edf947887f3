"""Tests for the CLI, from a downloaded price file to a stored report."""

import pytest

from baseload.cli import COMMANDS, main
from baseload.plans.catalog import discover_queries
from baseload.sources.tables import read_table
from tests.builders import (
    PREFIXES,
    READS,
    correction,
    csv_text,
    hourly,
    line,
    price_file,
    rates_with_breakevens,
    reservation,
    write_tables,
)
from tests.compare import values

BILL = "--billing {billing_lines}"
INBOX = "--source {billing_lines}"
ONE_DAY_ARGS = "--start 2020-01-01 --end 2020-01-02"

# Each case is (command line, table path under --output, column, expected values).
JOB_CASES = [
    ("append-offers --price-folder {price_folder}", "", "file_id", [1]),
    (
        "upsert-rates --files {price_files}",
        "rates",
        "ratecode",
        ["S.od", "S0.h", "S0.u"],
    ),
    (
        f"answer-requests {BILL} --requests {{evaluations}} --offers {{offers}}",
        "answers",
        "blocks",
        [30],
    ),
    (
        f"end-to-end {BILL} {ONE_DAY_ARGS} --price-folder {{price_folder}} --prefixes {{region_prefixes}}",
        "recommendations",
        "blocks",
        [3],
    ),
    (f"load-bill {BILL}", "lines", "status", ["accepted"]),
    (
        f"correct-bill {BILL} --corrections {{billing_corrections}}",
        "",
        "correction_id",
        [5],
    ),
    (
        f"restate-bill {BILL} {ONE_DAY_ARGS} --reservations {{reservations}}",
        "",
        "kind",
        ["unused", "usage"],
    ),
    ("append-downloads --downloads {download}", "", "ratecode", ["S0.u"]),
    (f"take-deliveries {BILL} --until 2020-01-02T00:00", "", "units", [300]),
    (f"stream-usage {INBOX}", "hours", "units", [300]),
    (f"stream-sessions {INBOX} --files-per-batch 1", "sessions", "units", [300]),
    (
        f"stream-spend {INBOX} --prices {{price_list}}",
        "windows",
        "list_cost",
        [300] * 7,
    ),
    (
        f"stream-recommendations {INBOX} {ONE_DAY_ARGS} --offers {{offers}}",
        "recommendations",
        "blocks",
        [3],
    ),
    (
        f"stream-alerts {INBOX} {ONE_DAY_ARGS} --reservations {{reservations}}",
        "alerts",
        "alert_hours",
        [9],
    ),
    ("stream-offers --source {price_files}", "offers", "ratecode", ["S0.u"]),
]
JOB_NAMES = [command_line.split()[0] for command_line, *_ in JOB_CASES]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> dict[str, str]:
    """Return paths to minimal input tables and to the offers and price folder built from them."""
    root = tmp_path_factory.mktemp("inputs")
    billing_line = line(0, 300)
    rates = rates_with_breakevens(0.01)
    request = {"start_date": "2020-01-01", "end_date": "2020-01-02", "accountid": "a"}
    tables = {
        "billing_lines": [billing_line],
        "billing_corrections": [correction(5, 1, "upsert", billing_line)],
        "evaluations": [{**request, "request_id": 1, "block_size": 10}],
        "price_files": [price_file(1, 0, rates)],
        "price_list": rates,
        "region_prefixes": PREFIXES,
        "reservations": [reservation(1, 100, 0, 10)],
    }
    paths = {
        name: write_tables(root / name, {name: rows}) for name, rows in tables.items()
    }
    paths |= {"offers": f"{root}/offers", "price_folder": f"{root}/price_folder"}
    paths["download"] = f"{root}/index.csv"
    (root / "index.csv").write_text(csv_text(rates))
    for command_line in (
        "offers --prices {price_list} --output {offers}",
        "publish-prices --files {price_files} --price-folder {price_folder}",
    ):
        assert main(command_line.format(**paths).split(), spark) == 0
    return paths


@pytest.fixture
def run(spark):
    return lambda command_line: main(command_line.split(), spark)


def test_builds_report_from_price_csv(spark, run, tmp_path):
    (tmp_path / "index.csv").write_text(csv_text(rates_with_breakevens(0.5, 0.9)))
    write_tables(
        tmp_path,
        {"billing_lines": hourly([200, 500] * 12, product_servicecode="Other")},
    )

    assert (
        run(f"offers --csv --prices {tmp_path}/index.csv --output {tmp_path}/offers")
        == 0
    )
    exit_code = run(
        f"report --billing {tmp_path}/billing_lines.parquet --offers {tmp_path}/offers "
        f"--start 2020-01-01 --end 2020-01-02 --service Other --hour-map --output {tmp_path}/report"
    )

    assert exit_code == 0
    report_df = read_table(spark, f"{tmp_path}/report")
    assert values(report_df, "location", "blocks") == [
        ("us-east-1", 2),
        ("us-east-1", 5),
    ]


@pytest.mark.parametrize(
    "chosen", ["types Node-Hrs|Disk-Hrs", r"pattern \b(Node|Disk)-Hrs$"]
)
def test_report_appends_downloads_and_filters_usage_types(spark, run, tmp_path, chosen):
    for sku in "AB":
        (tmp_path / f"{sku}.csv").write_text(
            csv_text(rates_with_breakevens(0.5, sku=sku))
        )
    usage = [
        ("Node-Hrs", "A"),
        ("FAR1-Disk-Hrs", "B"),
        ("BigNode-Hrs", "A"),
        (READS, "A"),
    ]
    lines = [
        line(0, "299.5", usage_type=usage_type, sku=sku) for usage_type, sku in usage
    ]
    write_tables(tmp_path, {"billing_lines": lines})

    exit_code = run(
        f"report --downloads {tmp_path}/A.csv {tmp_path}/B.csv --offers {tmp_path}/offers {ONE_DAY_ARGS} "
        f"--billing {tmp_path}/billing_lines.parquet --usage-{chosen} --peak-mode "
        f"--block-size 10 --account a --output {tmp_path}/report"
    )

    assert exit_code == 0
    report_df = read_table(spark, f"{tmp_path}/report")
    assert values(report_df, "ratecode", "blocks") == [("A0.u", 30), ("B0.u", 30)]


@pytest.mark.parametrize(
    "command_line, stored, column, expected", JOB_CASES, ids=JOB_NAMES
)
def test_each_job_writes_expected_output(
    spark, run, inputs, tmp_path, command_line, stored, column, expected
):
    assert run(f"{command_line.format(**inputs)} --output {tmp_path}") == 0
    assert values(read_table(spark, f"{tmp_path}/{stored}"), column) == [
        (x,) for x in expected
    ]


def test_queries_are_listed_and_run_by_name(run, small_dir, capsys):
    assert run("list") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    assert run(f"query --name unknown_prefixes --data-dir {small_dir}") == 0
    assert "sku_count" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command_line, message",
    [
        (
            "report --billing b --offers o --start 2020-02-01 --end 2020-01-01",
            "must lie before",
        ),
        (
            "report --billing b --offers o --start 2020-01-01 --end 2020-02-01",
            "cannot be found",
        ),
        ("query --name nothing --data-dir d", "no query 'nothing'"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, command_line, message):
    assert run(command_line) == 2
    assert message in capsys.readouterr().err


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(run, capsys, name):
    with pytest.raises(SystemExit, match="0"):
        run(f"{name} --help")
    assert f"baseload {name}" in capsys.readouterr().out
