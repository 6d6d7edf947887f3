"""Generators for small, deliberately dirty input tables. All data is synthetic.

Ties, boundary values, nulls, duplicates and malformed text are far more common than in real bills.
"""

from __future__ import annotations

from decimal import Decimal
from random import Random

from baseload import schemas
from tests import builders

ACCOUNT_IDS = ["01", "02", "03", "04", "unlisted"]
REGIONS = ["home-1", "home-1", "far-1", "FAR-1", "", None]
CAPACITY_TYPES = [
    builders.READS,
    "FAR1-WriteCapacityUnit-Hrs",
    "ZZ9-ReadCapacityUnit-Hrs:x",
]
EDGE_CASE_USAGE_TYPES = [
    "MirroredWriteCapacityUnit-Hrs",
    f"_{builders.READS}",
    f"é{builders.READS}",
    None,
]
VALID_SKUS = ["S0", "S1", "S2", "S3"]
EDGE_CASE_SKUS = ["free", "refund", "dear", "unpriced", "no-offer", "é"]
INVALID_NUMBERS = ["", None, "N/A", "NaN", "Inf", "1,5", "1d", "1e999"]
EDGE_CASE_NUMBERS = [" 0.02 ", "2E-2", "+.5", "-1", "0"]
PAYERS = {"01": "01", "02": "01", "03": "01", "04": None, "x": "04"}
LEASES = ["1yr", "3yr", "3 yr", "10yr", "0yr", "tbd", "", None]
FIRST_HOUR, LAST_HOUR = -48, 1463


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    lines = _generate_billing_lines(rng)
    return {
        "billing_lines": _with_duplicates(rng, lines),
        "billing_corrections": _with_duplicates(rng, _generate_corrections(rng, lines)),
        "price_list": _with_duplicates(rng, _generate_rates(rng)),
        "price_files": _generate_price_files(rng),
        "region_prefixes": builders.PREFIXES,
        "evaluations": _generate_evaluations(rng),
        "accounts": [
            {"account_id": account, "payer_account_id": payer}
            for account, payer in PAYERS.items()
        ],
        "reservations": _generate_reservations(rng),
        "billing_history": _with_duplicates(rng, _generate_billing_history(rng)),
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 20
    rng.shuffle(rows)
    return rows


def _generate_billing_lines(rng: Random) -> list[dict]:
    lines = []
    for index in range(36):
        is_steady = index < 12
        columns = {
            "account": rng.choice(ACCOUNT_IDS),
            "region": rng.choice(["home-1", None] if is_steady else REGIONS),
            "usage_type": rng.choice(
                CAPACITY_TYPES[:2]
                if is_steady
                else CAPACITY_TYPES + EDGE_CASE_USAGE_TYPES
            ),
            "sku": rng.choice(
                VALID_SKUS
                if is_steady
                else [*VALID_SKUS, *EDGE_CASE_SKUS, "lost", None]
            ),
            "resource": rng.choice([f"r{index}"] * 5 + ["", "shared", "é" * 300, None]),
            "pricing_term": rng.choice(["OnDemand"] * 5 + ["Reserved"]),
        }
        first_hour = FIRST_HOUR if is_steady else rng.randint(FIRST_HOUR, 900)
        last_hour = (
            rng.choice([LAST_HOUR, 700, 1000])
            if is_steady
            else first_hour + rng.randint(0, 150)
        )
        base_amount = rng.choice([50, 100, 300, 700])
        for hour in range(first_hour, last_hour + 1):
            if rng.random() < 0.004:
                base_amount = rng.choice([0, 100, 200, 450, 900])
            if rng.random() < 0.9:
                lines.append(_generate_line(rng, hour, base_amount, columns))
    for sku in EDGE_CASE_SKUS:
        lines += builders.hourly([250, 120, 330] * 40, account=f"only-{sku}", sku=sku)
    lines += builders.hourly([100] * 1440, account="constant", sku="S0")
    lines += builders.hourly([-5] * 720, account="refunds", sku="S0")
    lines += [
        builders.line(24 * day, 7, account="tied-shifts", sku="S0")
        for day in range(20, 40)
    ]
    return lines


def _generate_line(rng: Random, hour: int, base_amount: int, columns: dict) -> dict:
    amount = rng.choice(
        [base_amount] * 12
        + [
            base_amount + 100,
            base_amount * 3,
            f"{base_amount}.0001",
            -base_amount,
            None,
        ]
    )
    dirty_overrides = rng.choice(
        [{}] * 60
        + [{"pricing_term": term} for term in ("ondemand", None)]
        + [{"product_servicecode": service} for service in ("Other", None)]
        + [{"sku": None}, {"line_item_unblended_cost": None}]
    )
    cost = Decimal(amount or 0) * Decimal(
        rng.choice(["0.02", "0.02", "0.0201", "0.01", "0.03"])
    )
    return builders.line(
        hour + rng.choice([0] * 20 + [0.5, 0.50001, 0.99999]),
        amount,
        delay_hours=rng.choice([20] * 10 + [72, 72.00001, 500, -0.0001]),
        **{"line_item_unblended_cost": cost, **columns, **dirty_overrides},
    )


def _generate_corrections(rng: Random, lines: list[dict]) -> list[dict]:
    line_ids = [row["line_id"] for row in rng.sample(lines, 300)] + [-1, -2, -3]
    corrections = []
    for correction_id in range(600):
        change_type = rng.choice(["upsert"] * 4 + ["delete", "delete", "Delete"])
        payload = (
            {}
            if change_type == "delete" and correction_id % 2
            else dict(rng.choice(lines))
        )
        payload["line_id"] = rng.choice(line_ids)
        if rng.random() < 0.2:
            payload[rng.choice(schemas.LINE_CONTENT.names)] = None
        corrections.append(
            builders.correction(correction_id, rng.randint(0, 3), change_type, payload)
        )
    deleted_lines = [
        row for row in lines if row["line_item_usage_account_id"] == "tied-shifts"
    ]
    deletes = [
        builders.correction(-i, 9, "delete", row)
        for i, row in enumerate(deleted_lines, 1)
    ]
    return corrections + deletes


def _generate_rates(rng: Random) -> list[dict]:
    on_demand_prices = {
        "free": "0",
        "refund": "-0.01",
        "dear": "0.001",
        "unpriced": "N/A",
    }
    rates = []
    for sku in [*VALID_SKUS, *EDGE_CASE_SKUS, "reserved-only"]:
        product = {
            "usagetype": rng.choice([*CAPACITY_TYPES, "EDGE1-Reads", "", None]),
            "location": rng.choice(['Home, "east"', None]),
        }
        if sku != "reserved-only":
            rates += _generate_on_demand_rates(
                rng, sku, on_demand_prices.get(sku, "0.02"), product
            )
        if sku != "no-offer":
            rates += _generate_reserved_rates(rng, sku, product)
    return rates


def _generate_on_demand_rates(
    rng: Random, sku: str, price: str, product: dict
) -> list[dict]:
    tiers = [
        ("0", {"pricedescription": "first units (free tier)", "endingrange": "100"}),
        ("9", {"pricedescription": "(free tier) without end"}),
        ("0.03", {"startingrange": "100", "endingrange": "5000"}),
        ("0.04", {"startingrange": "1e2", "endingrange": " 5000.0"}),
        (
            "0.05",
            {"startingrange": rng.choice(["", "x", "4000"]), "endingrange": "6000"},
        ),
        (
            price,
            {
                "startingrange": "5000",
                "pricedescription": rng.choice(["", None, "top"]),
            },
        ),
        (rng.choice(INVALID_NUMBERS), {}),
        ("7", {"termtype": rng.choice(["ondemand", "Spot"])}),
    ]
    return [
        builders.rate(f"{sku}.od{index}", tier_price, sku, **product, **columns)
        for index, (tier_price, columns) in enumerate(tiers)
    ]


def _generate_reserved_rates(rng: Random, sku: str, product: dict) -> list[dict]:
    base_upfront_fee = rng.choice(["43.8", "20", "0.000049"])
    offers = [(base_upfront_fee, "0.005", "1yr", {})]
    offers += [("90", "0.003", lease, {}) for lease in ("3yr", "3 yr")]
    for index in range(2):
        columns = {
            "purchaseoption": rng.choice(["All Upfront", "", None]),
            "offeringclass": rng.choice(["standard", None]),
            "pricedescription": rng.choice(["hourly", "", None]),
            "servicename": f"Service {index}",
        }
        fees = (
            rng.choice(["60", "60", *INVALID_NUMBERS, *EDGE_CASE_NUMBERS]),
            rng.choice(["0.004", "1e999", *EDGE_CASE_NUMBERS]),
        )
        offers.append((*fees, rng.choice(LEASES), columns))
    return [
        row
        for index, (upfront_fee, hourly_fee, lease, columns) in enumerate(offers)
        for row in builders.reserved_rates(
            f"{sku}.r{index}", upfront_fee, hourly_fee, sku, lease, **product, **columns
        )
    ]


def _generate_price_files(rng: Random) -> list[dict]:
    versions = [("KeyValueDB", hour) for hour in (5.5, 200, 200, 201, 700)]
    versions += [("Other", -100), ("Other", 30), ("Emptied", 10)]
    files = []
    for file_id, (catalog, hour) in zip(
        rng.sample(range(50), 8), versions, strict=True
    ):
        rates = [row for row in _generate_rates(rng) if rng.random() < 0.9]
        rates += [{**row, "priceperunit": "0.0041"} for row in rng.sample(rates, 3)]
        rates += [
            builders.rate("", "1"),
            builders.rate("odd", "1", "nul\0 \uffff\r#\\"),
        ]
        malformed = [
            "",
            "cut,off",
            "," * 24,
            'stray"quote' + "," * 23,
            '"open' + "," * 23,
            " ",
        ]
        body = rng.sample(rates + malformed, len(rates) + len(malformed))
        text = builders.csv_text(body, rng.choice(["\n", "\r\n"]))
        trailing_newline = rng.choice(["", "\n", "\r\n", "\r"])
        files.append(
            {
                **builders.price_file(file_id, hour, [], catalog),
                "csv_text": text + trailing_newline,
            }
        )
    return [*files, {**builders.price_file(99, 20, [], "Emptied"), "csv_text": ""}]


def _generate_evaluations(rng: Random) -> list[dict]:
    start_dates = ["2020-01-01", "2020-01-15", "2019-06-01", "0001-01-01"] * 4
    end_dates = ["2020-01-31", "2020-01-16", "2020-01-15", "9999-12-31"] * 4
    invalid_dates = [
        None,
        "",
        "2020-02-30",
        "2020-1-5",
        " 2020-01-05",
        "2020-01-05\n",
        "0000-01-01",
    ]
    return [
        {
            "request_id": request_id,
            "start_date": rng.choice(start_dates + invalid_dates),
            "end_date": rng.choice(end_dates + invalid_dates),
            "accountid": rng.choice([*ACCOUNT_IDS, "nobody", None]),
            "block_size": rng.choice([100, 100, 100, 1, 7, 2**31 - 1, 0, -5, None]),
        }
        for request_id in range(80)
    ]


def _generate_reservations(rng: Random) -> list[dict]:
    reservations = []
    for reservation_id in range(24):
        start_hour = rng.choice([-9000, -30, 0, 10.25, 720, 744, 1000.0001, 1440])
        duration_hours = rng.choice(
            [0, -5, 0.5, 5, 30, 300, 720] + [26280] * (reservation_id < 8)
        )
        reservations.append(
            builders.reservation(
                reservation_id,
                rng.choice([100, 100, 300, 1000, 0, -100]),
                start_hour,
                start_hour + duration_hours,
                account_id=rng.choice([*ACCOUNT_IDS, "no-usage"]),
                product_usagetype=rng.choice(CAPACITY_TYPES[:2]),
                product_sku=[*VALID_SKUS, "unpriced", None][reservation_id % 6],
                upfront_paid=rng.choice([None, Decimal("1234.56")]),
                hourly_fee=rng.choice([None, Decimal("0.12345678")]),
            )
        )
    return reservations


def _generate_billing_history(rng: Random) -> list[dict]:
    """Generate daily series around the minimum history length and the inactivity cutoff."""
    lines = []
    for account in ACCOUNT_IDS:
        for region in ("home-1", None):
            for usage_type in CAPACITY_TYPES[:2]:
                last_day = rng.choice([-1, -3, -30, -31, -200])
                days = range(
                    last_day + 1 - rng.choice([181, 182, 183, 600]), last_day + 1
                )
                slope = rng.choice([0, 1, -1])
                dirty_amounts = rng.choice([[], [None, -9, 0, "0.5"]])
                columns = {
                    "account": account,
                    "region": region,
                    "usage_type": usage_type,
                }
                for day in days:
                    amount = rng.choice([900 + slope * day] * 40 + dirty_amounts)
                    term = rng.choice(["OnDemand", "Reserved"])
                    lines.append(
                        builders.line(24 * day, amount, pricing_term=term, **columns)
                    )
    return lines
