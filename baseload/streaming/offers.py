"""Incrementally refresh the offer table from a stream of published price files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baseload import schemas
from baseload.jobs.prices import (
    OFFER_COMPRESSION,
    PUBLISHED_OFFERS,
    build_offers_per_file,
)
from baseload.operators.editions import newest_editions
from baseload.sources.price_csv import parse_price_files
from baseload.sources.tables import fingerprint
from baseload.streaming.base import StreamJob, is_batch_pending

CATALOG_OFFERS = schemas.struct(
    schemas.struct(catalog_name=schemas.STRING), PUBLISHED_OFFERS
)


class OfferRefreshStream(StreamJob):
    """Maintain the offers from each catalog's latest file, without parsing older files."""

    input_schema = schemas.PRICE_FILES

    def __init__(self, spark: SparkSession, location: str, prefixes: DataFrame):
        super().__init__(spark, location, fingerprint(prefixes))
        self.prefixes = prefixes
        # Track editions separately because a catalog's latest file may contain no offers.
        self.adopted = self.table("adopted_editions", schemas.EDITIONS)
        self.output = self.revised_table(
            "offers", CATALOG_OFFERS, ["catalog_name"], compression=OFFER_COMPRESSION
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.adopted, batch_id):
            existing = self.adopted.read()
            latest = newest_editions(
                existing.unionByName(batch_df.select(*existing.columns))
            )
            self.adopted.append(latest.join(existing, "file_id", "left_anti"), batch_id)
        _, new_editions = self.adopted.last_change()

        rates = parse_price_files(batch_df.join(new_editions, "file_id", "left_semi"))
        new_offers = build_offers_per_file(
            rates, self.prefixes, per=["catalog_name", "file_id"]
        )
        self.output.replace_groups(new_editions, new_offers, batch_id)
