"""Tests that maximum billing amounts sum exactly or raise an error, regardless of ANSI mode."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from baseload import schemas
from baseload.operators import recommend
from tests.builders import (
    MONTH,
    make_df,
    hourly,
    line,
    make_capacity_lines_df,
    make_offers_df,
)
from tests.compare import values

MAX_AMOUNT = Decimal("99999999999999.9999")


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_recommendation_raises_on_hourly_sum_overflow(session):
    lines_df = make_capacity_lines_df(session, [line(0, MAX_AMOUNT)] * 10)
    offers_df = make_offers_df(session, [])
    with pytest.raises(PySparkException, match="overflow"):
        recommend.recommended_blocks(lines_df, offers_df, MONTH).collect()


def test_unrequested_accounts_are_filtered_before_aggregation(spark):
    dates = {"start_date": "2020-01-01", "end_date": "2020-01-02"}
    request = {**dates, "request_id": 1, "accountid": "a", "block_size": 1}
    lines_df = make_capacity_lines_df(
        spark, [line(0, 7), *[line(0, MAX_AMOUNT, account="unasked")] * 200]
    )
    requests_df = make_df(spark, [request], schemas.EVALUATIONS)
    results_df = recommend.answer_requests(
        requests_df, lines_df, make_offers_df(spark, [])
    )
    assert values(results_df, "total_units") == [(7,)]
