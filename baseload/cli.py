"""Plan reserved capacity from the command line.

A TABLE is a catalog table name or, if it contains a slash, a path to Parquet files or to a table
written by one of these commands.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from baseload import schemas
from baseload.jobs import billing, prices, recommendations
from baseload.operators import pricing, recommend, true_costs
from baseload.operators.lines import filter_capacity_lines
from baseload.parameters import (
    DEFAULT_BLOCK_SIZE,
    Capacity,
    Evaluation,
    ParameterError,
    Period,
)
from baseload.plans.catalog import discover_queries
from baseload.session import build_session
from baseload.sources.price_csv import PriceFolder, read_lines
from baseload.sources.regions import public_region_prefixes
from baseload.sources.stored import DEFAULT_BUCKETS, overwrite_table
from baseload.sources.tables import read_table
from baseload.streaming.base import StreamJob, read_parquet_stream
from baseload.streaming.offers import OfferRefreshStream
from baseload.streaming.purchases import IdleReservationStream, RecommendationStream
from baseload.streaming.usage import (
    HourlyUsageStream,
    ResourceSessionStream,
    TrailingSpendStream,
)

Command = Callable[[SparkSession, Namespace], DataFrame]

OPTIONS = {
    "account": {"help": "evaluate only this account"},
    "billing": {"metavar": "TABLE", "help": "the billing lines"},
    "block-size": {
        "type": int,
        "default": DEFAULT_BLOCK_SIZE,
        "help": "units per block",
    },
    "buckets": {
        "type": int,
        "default": DEFAULT_BUCKETS,
        "help": "folders for the usage kept",
    },
    "corrections": {"metavar": "TABLE", "help": "corrections to the bill"},
    "csv": {
        "action": "store_true",
        "help": "--prices is a CSV file, or a folder of them",
    },
    "data-dir": {"help": "a folder with one <name>.parquet per input table"},
    "downloads": {
        "nargs": "+",
        "metavar": "PATH",
        "help": "CSV price files, or folders of them",
    },
    "end": {"metavar": "yyyy-MM-dd", "help": "the day after the last evaluated one"},
    "files": {
        "metavar": "TABLE",
        "help": "price files with their catalog, time and text",
    },
    "files-per-batch": {"type": int, "help": "the most files that one batch takes"},
    "hour-map": {
        "action": "store_true",
        "help": "give the hourly usage as a map by time",
    },
    "interval": {"help": "keep running at this interval, such as '10 minutes'"},
    "name": {"help": "one of the names that the list command prints"},
    "offers": {"metavar": "TABLE", "help": "the offer table"},
    "output": {"metavar": "LOCATION", "help": "where the results are stored"},
    "peak-mode": {"action": "store_true", "help": "size for the peak, in whole units"},
    "prefixes": {
        "metavar": "TABLE",
        "help": "the region lookup; by default the built-in one",
    },
    "price-folder": {
        "metavar": "LOCATION",
        "help": "the folder that publish-prices fills",
    },
    "prices": {"metavar": "TABLE", "help": "the raw price list"},
    "requests": {"metavar": "TABLE", "help": "stored requests for a recommendation"},
    "reservations": {"metavar": "TABLE", "help": "the reservations bought so far"},
    "round-numbers": {
        "action": "store_true",
        "help": "accept amounts that must be rounded",
    },
    "service": {
        "default": Capacity.service,
        "help": "the service code whose capacity is planned",
    },
    "source": {
        "metavar": "LOCATION",
        "help": "the folder in which Parquet files arrive",
    },
    "start": {"metavar": "yyyy-MM-dd", "help": "the first evaluated day"},
    "table": {"help": "also register the result in the catalog under this name"},
    "text-order": {
        "action": "store_true",
        "help": "pick the greatest of several prices as text",
    },
    "until": {
        "type": datetime.fromisoformat,
        "help": "the last delivery time to take, in UTC",
    },
    "usage-pattern": {
        "metavar": "REGEX",
        "help": "find the usage types by this pattern instead",
    },
    "usage-types": {
        "metavar": "NAME|NAME",
        "default": "|".join(Capacity.usage_types),
        "help": "the usage types that are capacity, each found at the start of a word",
    },
}

COMMANDS: dict[str, tuple[Command, list[str], list[str]]] = {}


def command(required: str, optional: str = "") -> Callable[[Command], Command]:
    """Register a function as a subcommand with the named `OPTIONS`, using its docstring as help."""

    def register(handler: Command) -> Command:
        # Commands that accept --service also accept the usage type options.
        options = optional.replace("service", "service usage-types usage-pattern")
        COMMANDS[handler.__name__.replace("_", "-")] = (
            handler,
            required.split(),
            options.split(),
        )
        return handler

    return register


@command("prices output", "csv prefixes table text-order")
def offers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the offer table from a raw price list."""
    if args.csv:
        rates = prices.load_price_lines(
            read_lines(spark, [args.prices]), f"{args.output}/_source"
        )
    else:
        rates = read_table(spark, args.prices, schemas.PRICE_LIST)
    prefixes = _read_region_prefixes(spark, args)
    return prices.create_offers(
        rates, prefixes, args.output, args.table, args.text_order
    )


@command(
    "billing offers start end",
    "account block-size service downloads prefixes peak-mode round-numbers hour-map output",
)
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the blocks to buy per series and offer, after appending any downloaded offers."""
    evaluation = _build_evaluation(args)
    if args.downloads:
        if "/" not in args.offers:
            raise ParameterError(
                "downloads are appended to a location, not to a catalog table"
            )
        prices.append_downloads(
            spark, args.downloads, _read_region_prefixes(spark, args), args.offers
        )
    report_df = recommendations.build_purchase_report(
        spark, args.billing, args.offers, evaluation, args.peak_mode, args.round_numbers
    )
    if args.hour_map:
        report_df = recommend.with_hourly_usage_map(report_df, evaluation.period)
    return overwrite_table(report_df, args.output) if args.output else report_df


@command("requests billing offers output", "service")
def answer_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process all stored recommendation requests and quarantine invalid ones."""
    billing_df = read_table(spark, args.billing, schemas.BILLED_USAGE)
    result_df = recommendations.process_stored_requests(
        read_table(spark, args.requests, schemas.EVALUATIONS),
        filter_capacity_lines(billing_df, _capacity(args)),
        read_table(spark, args.offers, schemas.OFFERS),
        quarantine_location=f"{args.output}/rejected",
    )
    return overwrite_table(result_df, f"{args.output}/answers")


@command("files price-folder")
def publish_prices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add downloaded price files to the price folder."""
    folder = PriceFolder(spark, args.price_folder)
    folder.publish(read_table(spark, args.files, schemas.PRICE_FILES))
    return folder.editions()


@command("price-folder output", "prefixes")
def append_offers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append offers from new files in the price folder."""
    folder = PriceFolder(spark, args.price_folder)
    return prices.append_offers(folder, _read_region_prefixes(spark, args), args.output)


@command("downloads output", "prefixes")
def append_downloads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append offers from downloaded CSV price files, skipping files already loaded."""
    return prices.append_downloads(
        spark, args.downloads, _read_region_prefixes(spark, args), args.output
    )


@command("files output")
def upsert_rates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert rates from price files into the current rates table."""
    return prices.upsert_rates(
        read_table(spark, args.files, schemas.PRICE_FILES), args.output
    )


@command("price-folder prefixes billing start end output", "account block-size service")
def end_to_end(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build and write offers and purchase recommendations from the latest price files."""
    return recommendations.recommend_from_price_files(
        spark,
        args.price_folder,
        args.prefixes,
        args.billing,
        args.output,
        _build_evaluation(args),
    )


@command("billing output", "service round-numbers")
def load_bill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate billing lines and write them partitioned by usage date."""
    billing_df = read_table(
        spark, args.billing, schemas.BILLING_LINES, round_numbers=args.round_numbers
    )
    return billing.load_billing_lines(billing_df, args.output, args.service)


@command("billing corrections output")
def correct_bill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge corrections into the billing table, creating it on the first run."""
    bill = billing.CorrectedBill(spark, args.output)
    bill.create(read_table(spark, args.billing, schemas.BILLING_LINES))
    bill.merge(read_table(spark, args.corrections, schemas.BILLING_CORRECTIONS))
    return bill.lines()


@command("billing reservations start end output", "service")
def restate_bill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write capacity costs with reservation fees amortized over the resources that used them."""
    period = Period.parse(args.start, args.end)
    billing_df = read_table(spark, args.billing, schemas.BILLING_LINES, period)
    demand_df = filter_capacity_lines(billing_df, _capacity(args).with_reserved())
    reservations_df = read_table(spark, args.reservations, schemas.RESERVATIONS)
    return overwrite_table(
        true_costs.amortized_resource_cost(demand_df, reservations_df, period),
        args.output,
    )


@command("billing until output", "service")
def take_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally load lines delivered since the last run into the hourly usage table."""
    billing_df = read_table(spark, args.billing, schemas.BILLING_LINES)
    return billing.take_deliveries(billing_df, args.output, args.until, _capacity(args))


@command("source output", "service files-per-batch interval")
def stream_usage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update hourly usage from a stream of billing files."""
    return _run_streaming_job(
        HourlyUsageStream(spark, args.output, capacity=_capacity(args)), args
    )


@command("source output", "service files-per-batch interval")
def stream_sessions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update each resource's sessions from a stream of billing files."""
    capacity = _capacity(args).with_reserved()
    return _run_streaming_job(
        ResourceSessionStream(spark, args.output, capacity=capacity), args
    )


@command("source prices output", "service files-per-batch interval")
def stream_spend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update each account's trailing 7-day spend from a stream of billing files."""
    list_prices_df = pricing.get_list_prices(
        read_table(spark, args.prices, schemas.PRICE_LIST)
    )
    return _run_streaming_job(
        TrailingSpendStream(spark, args.output, list_prices_df, _capacity(args)), args
    )


@command(
    "source offers start end output",
    "account block-size service buckets files-per-batch interval",
)
def stream_recommendations(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update purchase recommendations from a stream of billing files."""
    offers_df = read_table(spark, args.offers, schemas.OFFERS)
    job = RecommendationStream(
        spark, args.output, offers_df, _build_evaluation(args), args.buckets
    )
    return _run_streaming_job(job, args)


@command(
    "source reservations start end output", "service buckets files-per-batch interval"
)
def stream_alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update idle reservation alerts from a stream of billing files."""
    job = IdleReservationStream(
        spark,
        args.output,
        read_table(spark, args.reservations, schemas.RESERVATIONS),
        Period.parse(args.start, args.end),
        capacity=_capacity(args).with_reserved(),
        buckets=args.buckets,
    )
    return _run_streaming_job(job, args)


@command("source output", "prefixes files-per-batch interval")
def stream_offers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh offers to each catalog's latest edition from a stream of price files."""
    return _run_streaming_job(
        OfferRefreshStream(spark, args.output, _read_region_prefixes(spark, args)), args
    )


@command("name data-dir", "output")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    queries = discover_queries()
    if args.name not in queries:
        raise ParameterError(
            f"there is no query {args.name!r}; the list command prints them"
        )
    result_df = queries[args.name](spark, args.data_dir)
    return overwrite_table(result_df, args.output) if args.output else result_df


def build_parser() -> ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = ArgumentParser(
        prog="baseload",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Print the ready-made queries.")
    for name, (handler, required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required + optional:
            subparser.add_argument(
                f"--{option}", required=option in required, **OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, print the first rows of its result, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    if args.command == "list":
        for name, query_fn in sorted(discover_queries().items()):
            print(f"{name:32}{inspect.getdoc(query_fn)}")
        return 0
    try:
        args.run(spark or build_session(), args).show()
    except (ParameterError, schemas.SchemaError, AnalysisException) as error:
        print(f"baseload {args.command}: {error}", file=sys.stderr)
        return 2
    return 0


def _capacity(args: Namespace) -> Capacity:
    usage_types = tuple(args.usage_types.split("|"))
    return Capacity(args.service, usage_types, usage_pattern=args.usage_pattern)


def _build_evaluation(args: Namespace) -> Evaluation:
    period = Period.parse(args.start, args.end)
    return Evaluation(period, args.block_size, args.account, _capacity(args))


def _read_region_prefixes(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.prefixes is None:
        return public_region_prefixes(spark)
    return read_table(spark, args.prefixes, schemas.REGION_PREFIXES)


def _run_streaming_job(job: StreamJob, args: Namespace) -> DataFrame:
    stream = read_parquet_stream(
        job.spark, args.source, job.input_schema, args.files_per_batch
    )
    job.start(stream, args.interval).awaitTermination()
    return job.result()
