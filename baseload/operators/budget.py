"""Select which blocks of a purchase plan to buy when a payer cannot afford all upfront fees.

Allocation is greedy: each payer's blocks are ranked by descending yield and bought if they fit the
remaining budget. The algorithm is sequential, but most of it reduces to a running total: every
block is bought up to the first that does not fit. Only the leftover budget at that point, less
than the price of one block, has to be allocated block by block.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    desc,
    element_at,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from baseload.functions.economics import saving
from baseload.functions.vectors import at_least_zero, integer_divide
from baseload.operators.joins import join_lookup
from baseload.operators.lines import SERIES_KEY
from baseload.operators.ordering import split_into_ordered_slices
from baseload.operators.pooling import with_payer
from baseload.operators.savings import select_best_purchases, compute_block_runs
from baseload.operators.series import build_series_usage
from baseload.parameters import DEFAULT_BLOCK_SIZE, Period, require_positive
from baseload.sources.scratch import materialize

CENTS_PER_DOLLAR = 100
YIELD_DECIMALS = 12
RUNS_PER_STRETCH = 256

_PLAN_COLUMNS = (*SERIES_KEY, "payer_id", "ratecode", "planned_blocks")

_Step = Callable[[Column, Column], Column]


def budget_purchase_plan(
    lines: DataFrame,
    offers: DataFrame,
    accounts: DataFrame,
    period: Period,
    budget_percent: int = 50,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Return blocks bought per series, capping each payer at a percentage of its planned fees."""
    plan = select_best_purchases(
        build_series_usage(lines, period), offers, period, block_size
    )
    runs = with_payer(_build_priced_runs(plan, period, block_size), accounts)
    return allocate_budget(runs, budget_percent)


def allocate_budget(runs: DataFrame, budget_percent: int) -> DataFrame:
    """Allocate each payer's budget across runs of identical blocks.

    A run has a `first_block`, a number of `blocks`, and a per-block `price` and `block_saving`.
    """
    require_positive("budget_percent", budget_percent)
    queue = materialize(_with_remaining_funds(runs, budget_percent))
    bought, price = col("bought"), col("price")
    initial_purchases = queue.withColumn(
        "bought", _affordable_blocks(at_least_zero(col("funds")), queue)
    )
    purchases = initial_purchases.unionByName(
        _allocate_leftover_budget(queue), allowMissingColumns=True
    )
    return purchases.groupBy(*_PLAN_COLUMNS).agg(
        F.sum(bought).alias("bought_blocks"),
        F.sum(bought * price).alias("spent_cents"),
        F.sum(when(bought > 0, bought * col("block_saving")).otherwise(0.0)).alias(
            "saving"
        ),
    )


def _build_priced_runs(plan: DataFrame, period: Period, block_size: int) -> DataFrame:
    """Group the planned blocks into runs, priced in whole cents."""
    price = greatest(
        F.round(col("upfrontfee") * (block_size * CENTS_PER_DOLLAR)), lit(1)
    ).cast("long")
    priced = plan.withColumns({"planned_blocks": col("blocks"), "price": price})
    term_columns = ["leaseterm", "ondemandhourlycost", "reservedinstancecost"]
    runs = compute_block_runs(
        priced, ["ratecode", "planned_blocks", "price", *term_columns], block_size
    )
    return runs.where(col("first_block") <= col("planned_blocks")).select(
        *SERIES_KEY,
        "ratecode",
        "planned_blocks",
        "first_block",
        (least("last_block", "planned_blocks") - col("first_block") + 1).alias(
            "blocks"
        ),
        "price",
        saving(col("used_units"), block_size, period.hours).alias("block_saving"),
    )


def _with_remaining_funds(runs: DataFrame, budget_percent: int) -> DataFrame:
    """Add `funds`: the budget minus the cost of all preceding runs, decreasing in queue order."""
    # Blocks in a series must be bought in order, so a block cannot outrank any that precede it.
    block_yield = F.round(col("block_saving") / col("price"), YIELD_DECIMALS)
    priority = F.min(block_yield).over(
        Window.partitionBy(*SERIES_KEY).orderBy("first_block")
    )
    order = [desc("priority"), *SERIES_KEY, "first_block"]
    run_price = col("blocks") * col("price")
    sliced = split_into_ordered_slices(
        runs.withColumn("priority", priority), ["payer_id"], order, run_price
    )
    slice_running_total = F.sum(run_price).over(
        Window.partitionBy("payer_id", "slice_no").orderBy(*order)
    )
    budget = integer_divide(
        col("group_weight").cast("decimal(20,0)") * budget_percent, 100
    )
    funds = budget - col("weight_before") - (slice_running_total - run_price)
    return sliced.select(
        *_PLAN_COLUMNS,
        "slice_no",
        "blocks",
        "price",
        "block_saving",
        funds.alias("funds"),
    )


def _allocate_leftover_budget(queue: DataFrame) -> DataFrame:
    """Allocate each payer's leftover budget to the runs after the first one that did not fit."""
    funds = col("funds")
    price = col("price")
    leftover = col("change")
    run_price = col("blocks") * price
    leftover_by_payer = queue.where((funds >= 0) & (funds < run_price)).select(
        "payer_id", (funds % price).alias("change")
    )
    candidates = join_lookup(
        queue.where(funds < 0), leftover_by_payer, "payer_id", "inner"
    ).where(price <= leftover)
    # Equally priced blocks are bought in queue order, so only the first leftover / price of them
    # can be bought. This bounds the collect_list below by the prices, not by the payer's size.
    for slice_keys in (["slice_no"], []):
        price_window = Window.partitionBy("payer_id", "price", *slice_keys).orderBy(
            funds.desc()
        )
        preceding_cost = F.sum(run_price).over(price_window) - run_price
        candidates = candidates.withColumn("ahead", preceding_cost).where(
            col("ahead") + price <= leftover
        )

    def deduct_cost(balance: Column, run: Column) -> Column:
        return balance - _affordable_blocks(balance, run) * run["price"]

    def explode_with_balance(
        df: DataFrame, array_col: str, output_col: str, step: _Step
    ) -> DataFrame:
        """Explode `array_col`, with the running balance before each element as `change`."""
        balances = aggregate(
            array_col,
            array(leftover).cast("array<long>"),
            lambda acc, item: array_append(acc, step(element_at(acc, -1), item)),
        )
        exploded = df.withColumn("balances", balances).select(
            "balances", posexplode(array_col)
        )
        return exploded.selectExpr(f"col AS {output_col}", "balances[pos] AS change")

    # array_append copies the array, so compute balances per chunk first, then within each chunk.
    chunks = transform(
        sequence(lit(1), size("runs"), lit(RUNS_PER_STRETCH)),
        lambda start: F.slice("runs", start, RUNS_PER_STRETCH),
    )
    run = struct("funds", *_PLAN_COLUMNS, "blocks", "price", "block_saving")
    return (
        candidates.groupBy("payer_id", "change")
        .agg(sort_array(collect_list(run), asc=False).alias("runs"))
        .withColumn("stretches", chunks)
        .transform(
            explode_with_balance,
            "stretches",
            "runs",
            lambda acc, runs: aggregate(runs, acc, deduct_cost),
        )
        .transform(explode_with_balance, "runs", "run", deduct_cost)
        .select("run.*", _affordable_blocks(leftover, col("run")).alias("bought"))
    )


def _affordable_blocks(balance: Column, run: Column | DataFrame) -> Column:
    return least(run["blocks"], integer_divide(balance, run["price"]))
