"""Data-quality audits of the raw feeds.

Each audit returns its findings as a DataFrame.  Per-table checks are folded
into one aggregation pass per table (all columns at once) and then unpivoted,
and reference checks first reduce the child column to (value, rows) with a
partial aggregation, so a value held by a third of all rows is one row by the
time it reaches a join.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfline.functions.cleaning import blank_to_null, standard_key, trim_ws
from wharfline.operators.joins import reconcile_keys
from wharfline.operators.quality import primary_key_violations as pk_violations
from wharfline.plans.gold import FACT_REFERENCES, order_days
from wharfline.plans.silver import SILVER_BUILDERS, shipment_times
from wharfline.schemas import FEED_FILES, NATURAL_KEYS, SHIPMENT_TIMES

# Feeds with a primary key, by input table name.
KEYED_TABLES = {FEED_FILES[f]: (f, k) for f, k in NATURAL_KEYS.items()}

# Every reference between feeds: (child table, child column, parent table, parent key).
REFERENCES = (
    ("purchase_orders", "vendorOrganizationIdentifier", "organizations", "organizationIdentifier"),
    ("purchase_orders", "buyerOrganizationIdentifier", "organizations", "organizationIdentifier"),
    ("shipments", "vendorOrganizationIdentifier", "organizations", "organizationIdentifier"),
    ("shipments", "buyerOrganizationIdentifier", "organizations", "organizationIdentifier"),
    ("shipments", "carrierOrganizationIdentifier", "organizations", "organizationIdentifier"),
    ("organization_changes", "organizationIdentifier", "organizations", "organizationIdentifier"),
    ("purchase_orders", "shipFromLocationIdentifier", "locations", "locationIdentifier"),
    ("purchase_orders", "shipToLocationIdentifier", "locations", "locationIdentifier"),
    ("shipments", "shipFromLocationIdentifier", "locations", "locationIdentifier"),
    ("shipments", "shipToLocationIdentifier", "locations", "locationIdentifier"),
    ("organizations", "locationIdentifier", "locations", "locationIdentifier"),
    ("inventory_positions", "locationIdentifier", "locations", "locationIdentifier"),
    ("supply_plans", "locationIdentifier", "locations", "locationIdentifier"),
    ("inventory_positions", "partNumber", "products", "partNumber"),
    ("supply_plans", "partNumber", "products", "partNumber"),
    ("order_products", "partNumber", "products", "partNumber"),
    ("order_products", "orderIdentifier", "purchase_orders", "orderIdentifier"),
)

# Identifier pairs reconciled across feeds: pair -> (left table, left column, right table, right column).
RECONCILED_PAIRS = {
    "order_shipment": ("purchase_orders", "orderIdentifier", "shipments", "shipmentIdentifier"),
    "product_plan": ("products", "partNumber", "supply_plans", "partNumber"),
    "product_inventory": ("products", "partNumber", "inventory_positions", "partNumber"),
    "product_order_line": ("products", "partNumber", "order_products", "partNumber"),
    "location_ship_to": ("locations", "locationIdentifier", "shipments", "shipToLocationIdentifier"),
    "organization_vendor": ("organizations", "organizationIdentifier", "shipments", "vendorOrganizationIdentifier"),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def primary_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL or repeated keys of the five keyed feeds, compared exactly."""
    frames = []
    for table, (_, key) in KEYED_TABLES.items():
        v = pk_violations(tables[table], key)
        frames.append(v.select(F.lit(table).alias("table_name"), F.col("key_value").cast("string"), "occurrences"))
    return _union(frames)


def standardized_key_collisions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Standard key forms (trimmed, upper-cased) held by two or more rows of one feed."""
    frames = []
    for table, (_, key) in KEYED_TABLES.items():
        df = tables[table].where(F.col(key).isNotNull())
        g = df.groupBy(standard_key(key).alias("standard_key")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(key)).alias("variants")
        )
        frames.append(g.where(F.col("rows") >= 2).select(F.lit(table).alias("table_name"), "standard_key", "rows", "variants"))
    return _union(frames)


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and NULLs of every column of every input table, one scan per table."""
    frames = []
    for table, df in tables.items():
        wide = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)],
        )
        long = wide.unpivot(["__rows"], [f"__n{i}" for i in range(len(df.columns))], "__col", "nulls")
        names = F.element_at(F.array(*[F.lit(c) for c in df.columns]), F.substring("__col", 4, 10).cast("int") + 1)
        frames.append(long.select(F.lit(table).alias("table_name"), names.alias("column_name"), F.col("__rows").alias("rows"), "nulls"))
    return _union(frames)


def _sketchable(df: DataFrame, c: str):
    """The column as a type the HLL sketch accepts; other types as text, marked since a sketch skips empty text."""
    t = df.schema[c].dataType.simpleString()
    col = F.col(f"`{c}`")
    return col if t in ("int", "bigint") else F.concat(F.lit("="), col.cast("string"))


def column_distinct_profile(tables: Mapping[str, DataFrame], lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct non-NULL values of every column, one scan per table.

    Each column feeds a DataSketches HLL sketch (``hll_sketch_agg``) whose state is a compact
    binary object, so sketching every column of a wide table in one aggregation stays small;
    with ``lg_config_k=14`` the relative standard error is about 0.8%.
    """
    frames = []
    for table, df in tables.items():
        wide = df.agg(
            *[
                F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(df, c), lg_config_k)), F.lit(0)).alias(f"__d{i}")
                for i, c in enumerate(df.columns)
            ]
        )
        long = wide.unpivot([], [f"__d{i}" for i in range(len(df.columns))], "__col", "approx_distinct")
        names = F.element_at(F.array(*[F.lit(c) for c in df.columns]), F.substring("__col", 4, 10).cast("int") + 1)
        frames.append(
            long.select(
                F.lit(table).alias("table_name"), names.alias("column_name"), F.col("approx_distinct").cast("double")
            )
        )
    return _union(frames)


def _reference_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every reference as (parent, child_table, child_column, value, rows), in one aggregation.

    Each child table is scanned once: its referencing columns are unpivoted into rows, all
    children are stacked, and one partially aggregated ``groupBy`` reduces them to one row
    per distinct referenced value.
    """
    by_child: dict[str, list[tuple[str, str]]] = {}
    for child, col, parent, _ in REFERENCES:
        by_child.setdefault(child, []).append((col, parent))
    stacked = []
    for child, refs in by_child.items():
        cols = [F.struct(F.lit(parent).alias("parent"), F.lit(col).alias("child_column"), F.col(col).alias("value")) for col, parent in refs]
        stacked.append(tables[child].select(F.lit(child).alias("child_table"), F.explode(F.array(*cols)).alias("r")))
    refs = _union(stacked).select("child_table", "r.parent", "r.child_column", "r.value").where(F.col("value").isNotNull())
    return refs.groupBy("parent", "child_table", "child_column", "value").agg(F.count(F.lit(1)).alias("rows"))


def _parent_keys(tables: Mapping[str, DataFrame], standardize: bool) -> DataFrame:
    parents = {(parent, key) for _, _, parent, key in REFERENCES}
    frames = []
    for parent, key in sorted(parents):
        k = standard_key(key) if standardize else F.col(key)
        frames.append(tables[parent].select(F.lit(parent).alias("parent"), k.alias("key")).where(F.col("key").isNotNull()))
    return _union(frames).distinct()


def foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL references that equal no parent key exactly, with the rows holding each."""
    refs = _reference_values(tables)
    keys = _parent_keys(tables, standardize=False)
    # A plain anti-join would run before the references are reduced to distinct values, so the unmatched are kept by a mark.
    known = keys.select("parent", F.col("key").alias("value"), F.lit(True).alias("known"))
    missing = refs.join(known, ["parent", "value"], "left").where("known is null")
    return missing.select("child_table", "child_column", "value", "rows")


def identifier_standardization_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference column: values, exact matches and matches once both sides are standardized."""
    refs = _reference_values(tables)
    exact = _parent_keys(tables, standardize=False).select(
        F.col("parent").alias("__ep"), F.col("key").alias("__ek"), F.lit(True).alias("__e")
    )
    std = _parent_keys(tables, standardize=True).select(
        F.col("parent").alias("__sp"), F.col("key").alias("__sk"), F.lit(True).alias("__m")
    )
    joined = refs.join(exact, (F.col("parent") == F.col("__ep")) & (F.col("value") == F.col("__ek")), "left").join(
        std, (F.col("parent") == F.col("__sp")) & (standard_key("value") == F.col("__sk")), "left"
    )
    report = joined.groupBy("child_table", "child_column").agg(
        F.sum("rows").cast("long").alias("rows_with_value"),
        F.sum(F.when(F.col("__e"), F.col("rows")).otherwise(0)).cast("long").alias("matched_exact"),
        F.sum(F.when(F.col("__m"), F.col("rows")).otherwise(0)).cast("long").alias("matched_standardized"),
    )
    # A reference column with no value at all still gets its row, with zero counts.
    spark = next(iter(tables.values())).sparkSession
    every = spark.createDataFrame([(c, col) for c, col, _, _ in REFERENCES], "child_table string, child_column string")
    return every.join(F.broadcast(report), ["child_table", "child_column"], "left").select(
        "child_table",
        "child_column",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("rows_with_value", "matched_exact", "matched_standardized")],
    )


def inventory_orphans(inventory: DataFrame, product: DataFrame, location: DataFrame) -> DataFrame:
    """Stock rows whose part or location is unknown (a NULL counts as unknown)."""
    parts = product.select(F.col("partNumber").alias("__p")).distinct().withColumn("__pk", F.lit(True))
    sites = location.select(F.col("locationIdentifier").alias("__l")).distinct().withColumn("__lk", F.lit(True))
    rows = inventory.select("partNumber", "locationIdentifier", "inventoryType", "quantity")
    joined = rows.join(parts, F.col("partNumber") == F.col("__p"), "left").join(
        sites, F.col("locationIdentifier") == F.col("__l"), "left"
    )
    no_part = F.col("__pk").isNull()
    no_site = F.col("__lk").isNull()
    missing = F.when(no_part & no_site, "both").when(no_part, "product").when(no_site, "location")
    return joined.where(no_part | no_site).select(
        "partNumber", "locationIdentifier", "inventoryType", "quantity", missing.alias("missing")
    )


def feed_reconciliation(tables: Mapping[str, DataFrame]) -> DataFrame:
    frames = []
    for pair, (lt, lc, rt, rc) in RECONCILED_PAIRS.items():
        r = reconcile_keys(tables[lt], lc, tables[rt], rc)
        frames.append(r.select(F.lit(pair).alias("pair"), "left_only", "right_only", "matched"))
    return _union(frames)


def date_key_coverage(supply_plan: DataFrame, shipment: DataFrame, order: DataFrame) -> DataFrame:
    """Dated plan and shipment rows, and how many of them have a day outside the order days."""
    days = order_days(order).withColumn("__known", F.lit(True))
    times = shipment_times(shipment)
    dated = shipment.select(*[times[c].cast("date").alias(c) for c in SHIPMENT_TIMES])
    ship_long = dated.unpivot([], list(SHIPMENT_TIMES), "column_name", "fullDate").select(
        F.lit("shipments").alias("table_name"), "column_name", "fullDate"
    )
    plan_long = supply_plan.select(
        F.lit("supply_plans").alias("table_name"), F.lit("startDate").alias("column_name"), F.col("startDate").alias("fullDate")
    )
    rows = plan_long.unionByName(ship_long)
    joined = rows.join(days, "fullDate", "left")
    return joined.groupBy("table_name", "column_name").agg(
        F.count("fullDate").alias("dated_rows"),
        F.count_if(F.col("fullDate").isNotNull() & F.col("__known").isNull()).alias("missing_key"),
    )


def shipment_status_consistency(shipment: DataFrame) -> DataFrame:
    arrived = F.col("actualTimeOfArrival").isNotNull()
    return shipment.groupBy(F.upper(trim_ws("status")).alias("status")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(arrived).alias("with_arrival"),
        F.count_if(~arrived).alias("without_arrival"),
    )


def vendor_namesakes(organization: DataFrame) -> DataFrame:
    """Names (trimmed, upper-cased) shared by two or more distinct standardized identifiers."""
    named = organization.select(
        F.upper(blank_to_null("name")).alias("name"),
        standard_key("organizationIdentifier").alias("__id"),
        F.upper(trim_ws("orgType")).alias("__type"),
    ).where(F.col("name").isNotNull())
    g = named.groupBy("name").agg(
        F.count_distinct("__id").alias("organizations"), F.count_distinct("__type").alias("org_types")
    )
    return g.where(F.col("organizations") >= 2)



def expected_gold_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and missing keys that each gold table must have, stated from the feeds without building the star.

    ``blocking_rows`` are plans without a known part or location, which a gold build refuses.  References are checked one
    at a time against their parent's identifiers, never against surrogate keys.
    """
    silver = {name: SILVER_BUILDERS[name](feeds[name]) for name in feeds}
    parents = {
        "dim_product": feeds["product"].select(F.col("partNumber").alias("__known")),
        "dim_organization": feeds["organization"].select(F.col("organizationIdentifier").alias("__known")),
        "dim_location": feeds["location"].select(F.col("locationIdentifier").alias("__known")),
        "dim_date": order_days(feeds["order"]).withColumnRenamed("fullDate", "__known"),
    }
    facts = {"dim_supply_plan": "supply_plan", "dim_shipment": "shipment", "fact_order": "order", "fact_inventory": "inventory"}
    none = F.lit(0).cast("long")

    def counts(table: str, rows: DataFrame, null_keys: Column = none, blocking: Column = none) -> DataFrame:
        measured = rows.agg(F.count(F.lit(1)).alias("row_count"), null_keys.alias("null_keys"), blocking.alias("blocking_rows"))
        return measured.select(F.lit(table).alias("table_name"), "*")

    found = [counts(table, rows) for table, rows in parents.items()]
    for table, feed in facts.items():
        columns = {c: parent for parent, roles in FACT_REFERENCES[table].items() for c in roles}
        rows = silver[feed].select(*[(F.col(c).cast("date") if parent == "dim_date" else F.col(c)).alias(c) for c, parent in columns.items()])
        for c, parent in columns.items():
            rows = rows.join(parents[parent].withColumn(f"__has_{c}", F.lit(True)), F.col(c) == F.col("__known"), "left").drop("__known")
        lacks = {c: F.col(f"__has_{c}").isNull() for c in columns}
        must_have = [lacks[c] for c, parent in columns.items() if table == "dim_supply_plan" and parent != "dim_date"]
        found.append(counts(table, rows, F.count_if(reduce(Column.__or__, lacks.values())), F.count_if(reduce(Column.__or__, must_have, F.lit(False)))))
    return _union(found)
