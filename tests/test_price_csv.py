"""Tests for reading price CSV files. The malformed lines and special characters are synthetic."""

import gzip
from random import Random

from baseload import schemas
from baseload.sources import price_csv
from baseload.sources.price_csv import PriceFolder
from tests.builders import csv_line, csv_text, make_df, price_file, rate
from tests.compare import values


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = Random(0)
    base_chars = [*"aé😀\",\\ #\t\r'", *'""']
    records = [
        tuple(
            "".join(rng.choices(base_chars + extra_chars, k=rng.randint(0, 4)))
            for _ in range(24)
        )
        for extra_chars in [[], ["\0"], ["\uffff"]] * 150
    ]
    records.append(('long "quoted" text, ' * 5000,) * 24)
    body = [csv_line(record, quote_all=rng.random() < 0.3) for record in records]
    (tmp_path / "prices.csv").write_bytes(csv_text(body, "\r\n").encode())

    rates_df = price_csv.parse_valid_lines(price_csv.read_lines(spark, [str(tmp_path)]))
    actual = values(rates_df, "line_no", *schemas.PRICE_COLUMNS)
    assert actual == [(line_no, *record) for line_no, record in enumerate(records, 7)]


def test_every_line_is_accepted_or_rejected(spark):
    commas = "," * 23
    malformed = [
        "a,b",
        commas + ",",
        f'a"b{commas}',
        f'"a"b{commas}',
        f'"a{commas}',
        f' "a"{commas}',
        " ",
    ]
    files_df = make_df(
        spark, [price_file(1, 0, [commas, "", *malformed, commas])], schemas.PRICE_FILES
    )
    lines_df = price_csv.split_lines(files_df)

    assert values(price_csv.parse_valid_lines(lines_df), "line_no", "sku") == [
        (7, ""),
        (16, ""),
    ]
    rejected_df = price_csv.filter_malformed_lines(lines_df)
    assert values(rejected_df, "line_no", "line") == list(enumerate(malformed, 9))


def test_line_numbers_are_continuous_across_file_splits(cluster_like, tmp_path):
    cluster_like.conf.set("spark.sql.files.maxPartitionBytes", "150000")
    cluster_like.conf.set("spark.sql.files.openCostInBytes", "1")
    csv_bytes = csv_text(
        [rate(str(line_no), "1") for line_no in range(7, 4000)]
    ).encode()
    (tmp_path / "plain.csv").write_bytes(csv_bytes)
    (tmp_path / "copy.csv").write_bytes(csv_bytes)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(csv_bytes))

    rates_df = price_csv.parse_valid_lines(
        price_csv.read_lines(cluster_like, [str(tmp_path)])
    )
    assert values(rates_df, "line_no", "ratecode") == sorted(
        [(n, str(n)) for n in range(7, 4000)] * 3
    )


def test_publish_is_idempotent_after_interruption(spark, tmp_path, stopped_after):
    rows = [
        price_file(-1, 0, [rate("a", "1")]),
        price_file(2, 1, [rate("b", "1")], catalog="x/=y"),
    ]
    files_df = make_df(spark, rows, schemas.PRICE_FILES)
    with stopped_after(0):
        PriceFolder(spark, str(tmp_path)).publish(files_df)
    folder = PriceFolder(spark, str(tmp_path))
    folder.publish(files_df)
    folder.publish(files_df)

    assert values(folder.lines(folder.editions()), "file_id", "line_no") == [
        (-1, 7),
        (2, 7),
    ]


def test_reads_only_requested_file_versions(spark, tmp_path):
    folder = PriceFolder(spark, str(tmp_path))
    files = [price_file(file_id, 0, [rate("a", "1")]) for file_id in (1, 2)]
    folder.publish(make_df(spark, files, schemas.PRICE_FILES))
    # Deliberately corrupt this file so that reading it fails checksum validation.
    (corrupt_file,) = tmp_path.glob("csv/*/file_id=1/part-*")
    corrupt_file.write_bytes(corrupt_file.read_bytes().swapcase())

    assert values(folder.lines(folder.editions().where("file_id = 2")), "file_id") == [
        (2,)
    ]
