"""Generate recommendations from stored tables and refresh them incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from baseload import schemas
from baseload.jobs.prices import load_price_lines, get_offer_table
from baseload.operators import corrections, pricing, recommend
from baseload.operators.editions import select_latest_editions
from baseload.operators.joins import join_null_safe
from baseload.operators.lines import (
    SERIES_KEY,
    deduplicate_lines,
    filter_evaluation_lines,
)
from baseload.parameters import Evaluation
from baseload.sources.files import pin_parameters
from baseload.sources.price_csv import PriceFolder
from baseload.sources.revised import MergeOnReadTable
from baseload.sources.scratch import materialize, measured
from baseload.sources.stored import StoredTable, overwrite_table
from baseload.sources.tables import fingerprint, read_table

DAILY_USAGE_WITH_COUNTS = schemas.struct(schemas.DAILY_USAGE, lines=schemas.LONG)


def build_purchase_report(
    spark: SparkSession,
    billing_table: str,
    offer_table: str,
    evaluation: Evaluation,
    peak_mode: bool = False,
    round_numbers: bool = False,
) -> DataFrame:
    """Build the purchase report from the billing and offer tables, each given by name or path."""
    period = evaluation.period
    billing = read_table(
        spark, billing_table, schemas.BILLED_USAGE, period, round_numbers
    )
    offers = read_table(spark, offer_table, schemas.OFFERS)
    report_fn = (
        recommend.peak_mode_report if peak_mode else recommend.recommendation_report
    )
    return report_fn(
        filter_evaluation_lines(billing, evaluation),
        offers,
        period,
        evaluation.block_size,
    )


def process_stored_requests(
    requests: DataFrame, lines: DataFrame, offers: DataFrame, quarantine_location: str
) -> DataFrame:
    """Quarantine invalid requests with their rejection reason and process the valid ones."""
    overwrite_table(recommend.rejected_requests(requests), quarantine_location)
    return recommend.answer_requests(requests, lines, offers)


def recommend_from_price_files(
    spark: SparkSession,
    price_folder: str,
    prefix_table: str,
    billing_table: str,
    output: str,
    evaluation: Evaluation,
) -> DataFrame:
    """Build offers from each catalog's latest price file, then compute purchase recommendations.

    Writes `raw_prices`, `price_quarantine`, `offers` and `recommendations` under `output` and
    returns the recommendations. The offer table stores a fingerprint of its inputs, so a restarted
    run skips to the second stage unless a newer file has arrived.
    """
    billing = read_table(spark, billing_table, schemas.BILLED_USAGE, evaluation.period)
    prefixes = read_table(spark, prefix_table, schemas.REGION_PREFIXES)
    folder = PriceFolder(spark, price_folder)
    latest_editions = select_latest_editions(folder.editions())

    offers = get_offer_table(spark, f"{output}/offers")
    input_fingerprint = fingerprint(latest_editions, prefixes)
    if offers.progress != input_fingerprint:
        rates = load_price_lines(folder.lines(latest_editions), output)
        offers.replace(
            pricing.build_offer_table(rates, prefixes), progress=input_fingerprint
        )

    lines = filter_evaluation_lines(billing, evaluation)
    period = evaluation.period
    block_size = evaluation.block_size
    recommendations = recommend.size_purchases_for_period(
        lines, offers.read(), period, block_size
    ).select(
        *SERIES_KEY,
        "sku",
        "ratecode",
        "location",
        "leaseterm",
        "breakevenpercentage",
        "level",
        "blocks",
        (col("blocks") * block_size * col("upfrontfee")).alias("upfront_total"),
    )
    return overwrite_table(recommendations, f"{output}/recommendations")


class StoredRecommendations:
    """A stored table of block recommendations, computed from deduplicated billing lines.

    Daily usage from the original bill is stored alongside it. A refresh subtracts the old versions
    of corrected lines and adds the new ones, so the full bill is never re-aggregated.
    """

    def __init__(self, location: str, offers: DataFrame, evaluation: Evaluation):
        self.offers = offers
        self.evaluation = evaluation
        spark = offers.sparkSession
        pin_parameters(spark, location, evaluation, fingerprint(offers))
        self.delivered = StoredTable(
            spark, f"{location}/delivered_usage", DAILY_USAGE_WITH_COUNTS
        )
        self.table = MergeOnReadTable(
            spark, f"{location}/blocks", schemas.RECOMMENDATIONS, SERIES_KEY
        )

    def create(self, billing: DataFrame) -> None:
        """Compute and store the recommendations for the uncorrected bill."""
        self.delivered.replace(
            corrections.aggregate_signed_usage(self._signed_lines(billing, 1))
        )
        self.table.replace(self._recommend(self.delivered.read()))

    def refresh(self, billing: DataFrame, all_corrections: DataFrame) -> DataFrame:
        """Recompute the series affected by corrections and return the changed recommendations.

        `billing` is the bill passed to `create`, and `all_corrections` holds every correction
        issued so far, which makes the refresh idempotent.
        """
        latest_corrections = measured(
            corrections.get_latest_corrections(all_corrections)
        )
        retracted = self._signed_lines(
            billing.join(latest_corrections, "line_id", "left_semi"), -1
        )
        upserted = self._signed_lines(
            corrections.get_upserted_lines(latest_corrections), 1
        )
        usage_delta = materialize(retracted.unionByName(upserted))
        # Include superseded corrections, since an earlier refresh may have applied them.
        correction_keys = filter_evaluation_lines(
            all_corrections, self.evaluation
        ).select(*SERIES_KEY)
        affected_keys = measured(
            usage_delta.select(*SERIES_KEY).union(correction_keys).distinct()
        )

        def read_affected_rows(table: StoredTable | MergeOnReadTable) -> DataFrame:
            return join_null_safe(table.read(), affected_keys, SERIES_KEY, "left_semi")

        base_usage = read_affected_rows(self.delivered)
        before = read_affected_rows(self.table)
        daily_usage = corrections.net_daily_usage(
            base_usage.unionByName(corrections.aggregate_signed_usage(usage_delta))
        )
        self.table.replace_groups(affected_keys, self._recommend(daily_usage))
        self.table.compact()
        return corrections.diff_recommendations(before, read_affected_rows(self.table))

    def _signed_lines(self, billing: DataFrame, sign: int) -> DataFrame:
        lines = filter_evaluation_lines(billing, self.evaluation)
        deduplicated = deduplicate_lines(
            lines, *SERIES_KEY, "sku", "started_at", "amount"
        )
        return deduplicated.withColumn("sign", lit(sign))

    def _recommend(self, daily_usage: DataFrame) -> DataFrame:
        period = self.evaluation.period
        block_size = self.evaluation.block_size
        return recommend.recommend_blocks_from_daily(
            daily_usage, self.offers, period, block_size
        )
