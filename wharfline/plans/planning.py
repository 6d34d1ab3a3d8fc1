"""Planning questions over stock, plans and order lines: what runs out, how long stock lasts, which parts matter.

Stock and plan rows have no key, and a snapshot or batch that is loaded twice repeats them, so equal rows
count once.  Quantities are added up per part, location and unit before anything is compared; what is left
for a window is one row per day or month at most, however many rows a busy part has.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharfline.functions.cleaning import blank_to_null
from wharfline.operators.keys import number_rows

STOCK_KEYS = ["partNumber", "locationIdentifier", "quantityUnits"]


def _stock_on_hand(inventory: DataFrame) -> DataFrame:
    return inventory.distinct().where(F.col("inventoryType") == "ON_HAND")


def _quantity():
    return F.coalesce(F.col("quantity"), F.lit(0)).cast("long")


def inventory_days_of_cover(inventory: DataFrame, supply_plan: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Days the stock on hand lasts at the mean daily demand planned for the next ``days`` days.

    A part without planned demand has no cover to state (NULL); one without stock has none left (0).
    """
    start, none = F.lit(as_of), F.lit(0).cast("long")
    demand = supply_plan.distinct().where(
        (F.col("planParentType") == "DEMAND") & (F.col("startDate") >= start) & (F.col("startDate") < F.date_add(start, days))
    )
    stock = _stock_on_hand(inventory).select(*STOCK_KEYS, _quantity().alias("on_hand"), none.alias("demand"))
    both = stock.unionByName(demand.select(*STOCK_KEYS, none.alias("on_hand"), _quantity().alias("demand")))
    totals = both.groupBy(*STOCK_KEYS).agg(F.sum("on_hand").alias("on_hand_quantity"), F.sum("demand").alias("planned_demand"))
    cover = F.when(F.col("planned_demand") != 0, F.col("on_hand_quantity") / (F.col("planned_demand") / F.lit(float(days))))
    return totals.withColumn("days_of_cover", cover)


def stockout_projection(inventory: DataFrame, supply_plan: DataFrame, as_of: dt.date) -> DataFrame:
    """Parts whose stock falls below zero at the end of any day from ``as_of`` on, when first and how far.

    Stock on hand is the opening balance of ``as_of``; each plan counts in full on its start date.
    """
    sign = F.when(F.col("planParentType") == "SUPPLY", 1).when(F.col("planParentType") == "DEMAND", -1)
    plans = supply_plan.distinct().where((F.col("startDate") >= F.lit(as_of)) & F.col("planParentType").isin("SUPPLY", "DEMAND"))
    moves = plans.select(*STOCK_KEYS, F.col("startDate").alias("day"), (_quantity() * sign).alias("change"), F.lit(0).cast("long").alias("opening"))
    stock = _stock_on_hand(inventory).select(*STOCK_KEYS, F.lit(as_of).alias("day"), _quantity().alias("change"), _quantity().alias("opening"))
    daily = moves.unionByName(stock).groupBy(*STOCK_KEYS, "day").agg(F.sum("change").alias("change"), F.sum("opening").alias("opening"))
    so_far = Window.partitionBy(*STOCK_KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balances = daily.withColumn("balance", F.sum("change").over(so_far))
    short = F.col("balance") < 0
    return (
        balances.groupBy(*STOCK_KEYS)
        .agg(
            F.sum("opening").alias("opening_quantity"),
            F.min(F.when(short, F.col("day"))).alias("first_short_date"),
            F.min_by(-F.col("balance"), F.when(short, F.col("day"))).alias("short_quantity"),
            F.min("balance").alias("lowest_balance"),
        )
        .where(F.col("first_short_date").isNotNull())
    )


def part_vendor_dependence(order_product: DataFrame, order: DataFrame) -> DataFrame:
    """Per part: orders naming it, vendors they went to, and the share of the vendor with most of them.

    An order counts once per part.  Vendors are compared trimmed and upper-cased; on a tie the first by
    name is the top vendor.
    """
    orders = order.select("orderIdentifier", F.upper(blank_to_null("vendorOrganizationIdentifier")).alias("vendor"))
    lines = order_product.where(F.col("partNumber").isNotNull()).select("orderIdentifier", "partNumber")
    named = lines.join(orders.where(F.col("vendor").isNotNull()), "orderIdentifier").distinct()
    per_vendor = named.groupBy("partNumber", "vendor").agg(F.count("*").alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("n"), F.col("vendor")))
    parts = per_vendor.groupBy("partNumber").agg(F.sum("n").alias("orders"), F.count("*").alias("vendors"), top.alias("top"))
    share = -F.col("top.n") / F.col("orders")
    return parts.select("partNumber", "orders", "vendors", F.col("top.vendor").alias("top_vendor"), share.alias("top_vendor_share"))


def part_abc_classes(
    product: DataFrame, order_product: DataFrame, a_share: Decimal = Decimal("0.80"), b_share: Decimal = Decimal("0.95")
) -> DataFrame:
    """Every part ranked by its order lines and classed by the share that the parts before it hold.

    Ranks come from the distributed numbering.  Parts with equally many lines follow each other, so the
    running total needs only the totals per line count, of which there are few: n different counts take
    at least n * n / 2 lines.
    """
    lines = order_product.where(F.col("partNumber").isNotNull()).distinct().groupBy("partNumber").agg(F.count("*").alias("order_lines"))
    parts = product.select("partNumber").join(lines, "partNumber", "left")
    parts = parts.select("partNumber", F.coalesce("order_lines", F.lit(0)).alias("order_lines"), (-F.coalesce("order_lines", F.lit(0))).alias("most_first"))
    ranked, _ = number_rows(parts, "rank", ["most_first", "partNumber"])
    levels = ranked.groupBy("order_lines").agg(F.count("*").alias("parts"))
    before = Window.orderBy(F.desc("order_lines")).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    held = F.col("parts") * F.col("order_lines")
    levels = levels.select(
        "order_lines",
        F.coalesce(F.sum("parts").over(before), F.lit(0)).alias("parts_before"),
        F.coalesce(F.sum(held).over(before), F.lit(0)).alias("lines_before"),
        F.sum(held).over(total).alias("all_lines"),
    )
    through = F.col("lines_before") + (F.col("rank") - F.col("parts_before")) * F.col("order_lines")
    parts = ranked.join(levels, "order_lines").withColumn("through", through)
    earlier = F.col("through") - F.col("order_lines")
    below = lambda share: earlier < F.col("all_lines") * F.lit(share)
    return parts.select(
        "partNumber",
        "order_lines",
        "rank",
        F.when(F.col("all_lines") > 0, F.col("through") / F.col("all_lines")).alias("cumulative_share"),
        F.when(below(a_share), "A").when(below(b_share), "B").otherwise("C").alias("abc_class"),
    )
