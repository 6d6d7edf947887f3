"""Tests for building offers from price list rates."""

import pytest

from baseload import schemas
from baseload.operators import price_checks, pricing
from baseload.sources.regions import PUBLIC_REGION_PREFIXES, public_region_prefixes
from tests.builders import make_offers_df, prefixes, price_list, rate, reserved_rates
from tests.compare import collect_rows, values


def test_offer_table_has_expected_schema_and_values(spark):
    product = {"usagetype": "FAR1-ReadCapacityUnit-Hrs"}
    rates = [
        rate("od", "0.01"),
        *reserved_rates("r", "26.28", "0.002", lease="3yr", **product),
    ]
    offers_df = pricing.build_offer_table(price_list(spark, rates * 2), prefixes(spark))

    assert offers_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in schemas.OFFERS
    ]
    (offer,) = collect_rows(offers_df)
    assert (offer["region"], offer["key"]) == ("far-1", "3::HEAVYUTILIZATION::STANDARD")
    assert offer["reservedinstancecost"] == pytest.approx(78.84)
    assert offer["ondemandcostforterm"] == pytest.approx(262.8)
    assert offer["breakevenpercentage"] == pytest.approx(0.3)
    assert offer["costsavings"] == pytest.approx(183.96)
    assert offer["percentsavings"] == pytest.approx(70)


def test_only_finite_decimal_numbers_parse_as_prices(spark):
    valid_prices = {" 0.5 ": 0.5, "1.3E-4": 0.00013, "+.5": 0.5, "5.": 5.0, "-2": -2.0}
    invalid_prices = dict.fromkeys(
        ["", "N/A", "1,25", "NaN", "Inf", "1e999", "1d", "0x1", "1\n", "٣"]
    )
    expected = {**valid_prices, **invalid_prices}
    rates = [rate(text, text, sku=text) for text in expected]
    assert (
        dict(values(pricing.get_list_prices(price_list(spark, rates)), "sku", "price"))
        == expected
    )


def test_list_price_excludes_free_and_lower_tiers(spark):
    rates = [
        rate("free", "9", pricedescription="nothing (free tier)"),
        rate("lower", "8", endingrange="1000"),
        rate("top", "2", pricedescription=None),
    ]
    assert values(pricing.get_list_prices(price_list(spark, rates)), "price") == [
        (2.0,)
    ]


@pytest.mark.parametrize("text_order, expected", [(False, 10.25), (True, 9.5)])
def test_prices_compare_numerically_unless_text_order_is_set(
    spark, text_order, expected
):
    rates = [rate("a", "9.5"), rate("b", "10.25")]
    rates += reserved_rates("x", "9.5", "10.25") + reserved_rates("y", "10.25", "9.5")
    fees_df = pricing.offer_fees(price_list(spark, rates), text_order=text_order)
    prices = values(fees_df, "ondemandhourlycost", "upfrontfee", "adjustedpriceperunit")
    assert prices == [(expected, expected, expected)]


def test_incomplete_offers_are_kept_with_null_breakeven(spark):
    rates = [
        *(
            rate("a", "1", "no-upfront"),
            *reserved_rates("a", None, "0.5", "no-upfront"),
        ),
        *(rate("b", "0", "free"), *reserved_rates("b", "1", "0.5", "free")),
        *(
            rate("c", "1", "no-term"),
            *reserved_rates("c", "1", "0.5", "no-term", lease="tbd"),
        ),
        *reserved_rates("d", "1", "0.5", "never-on-demand"),
    ]
    assert values(make_offers_df(spark, rates), "sku", "breakevenpercentage") == [
        ("free", None),
        ("no-term", None),
        ("no-upfront", None),
    ]


def test_region_is_derived_from_usage_type_prefix(spark):
    expected = {
        "USW2-Reads": "us-west-2",
        "EU-Reads": "eu-west-1",
        "Reads-Hrs": "us-east-1",
        "EDGE1-Reads": "us-east-1",
        None: "us-east-1",
        "ZZZ9-Reads": None,
        "usw2-Reads": None,
    }
    rates_df = price_list(
        spark, [rate("r", "1", usagetype=usage_type) for usage_type in expected]
    )
    lookup_df = public_region_prefixes(spark)

    regions_df = pricing.usage_type_regions(rates_df, lookup_df)
    assert dict(values(regions_df, "usagetype", "region")) == expected
    assert values(price_checks.unknown_prefixes(rates_df, lookup_df), "prefix") == [
        ("ZZZ9",),
        ("usw2",),
    ]
    assert max(map(len, PUBLIC_REGION_PREFIXES.values())) <= schemas.MAX_REGION_LENGTH
