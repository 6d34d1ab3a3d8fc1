"""Gold layer: the star schema with surrogate keys.

Dimensions are numbered first (by natural key) so every fact built in the same
run resolves its natural keys to the same surrogate keys.  Each foreign key is a
left lookup: the fact keeps every row and an unmatched or NULL natural key gives a
NULL key.  Facts without identifiers are numbered on their own columns before that.

A published table whose records have identifiers keeps its numbers, and new records get the next ones.  Only
when published records are gone is it numbered anew; ``moved`` then holds the old numbers, so that published
tables with its keys can follow.

``validate_gold`` runs the integrity checks of the published schema: surrogate
keys dense and distinct, natural keys unique, every non-NULL foreign key inside
its parent's key range, and no supply plan without a product or location.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.functions.cleaning import date_parts, parse_timestamp, trim_ws
from wharfline.operators.joins import date_key_join, role_playing_join
from wharfline.operators.keys import number_rows
from wharfline.operators.quality import IntegrityError
from wharfline.schemas import (
    GOLD_DDL,
    GOLD_FOREIGN_KEYS,
    GOLD_KEYS,
    GOLD_TABLES,
    ORDER_TIMES,
    SHIPMENT_TIMES_ALL,
    SILVER_DDL,
    column_names,
)
from wharfline.sources.warehouse import saved

# Output key column of each shipment time role.
SHIPMENT_DATE_ROLES = {
    "dateCreated": "dateCreatedKey",
    "requestedTimeOfArrival": "requestedArrivalKey",
    "committedTimeOfArrival": "committedArrivalKey",
    "actualShipDate": "actualShipDateKey",
    "estimatedTimeOfArrival": "estimatedArrivalKey",
    "revisedEstimatedTimeOfArrival": "revisedArrivalKey",
    "predictedTimeOfArrival": "predictedArrivalKey",
    "actualTimeOfArrival": "actualArrivalKey",
}
ORDER_DATE_ROLES = {c: c + "Key" for c in ORDER_TIMES}
SHIPMENT_ORG_ROLES = {
    "vendorOrganizationIdentifier": "vendorOrgKey",
    "buyerOrganizationIdentifier": "buyerOrgKey",
    "carrierOrganizationIdentifier": "carrierOrgKey",
}
ORDER_ORG_ROLES = {k: v for k, v in SHIPMENT_ORG_ROLES.items() if k != "carrierOrganizationIdentifier"}
LOCATION_ROLES = {"shipFromLocationIdentifier": "shipFromLocKey", "shipToLocationIdentifier": "shipToLocKey"}


DIMENSIONS = ("dim_product", "dim_organization", "dim_location", "dim_date", "dim_date_full")

# From the dimension that is smallest as a rule to the largest.
LOOKUP_ORDER = ("dim_date", "dim_date_full", "dim_location", "dim_organization", "dim_product")

# How the star's facts find their keys: silver column -> key column, per dimension.
FACT_REFERENCES = {
    "dim_supply_plan": {
        "dim_product": {"product_partNumber": "productKey"},
        "dim_location": {"location_locationIdentifier": "locationKey"},
        "dim_date": {"startDate": "startDateKey"},
    },
    "dim_shipment": {
        "dim_organization": SHIPMENT_ORG_ROLES,
        "dim_location": LOCATION_ROLES,
        "dim_date": {c: k for c, k in SHIPMENT_DATE_ROLES.items() if c != "revisedEstimatedTimeOfArrival"},
    },
    "fact_order": {"dim_organization": ORDER_ORG_ROLES, "dim_location": LOCATION_ROLES, "dim_date": ORDER_DATE_ROLES},
    "fact_inventory": {"dim_product": {"partNumber": "productKey"}, "dim_location": {"locationIdentifier": "locationKey"}},
    "fact_shipment_measures": {"dim_organization": SHIPMENT_ORG_ROLES, "dim_location": LOCATION_ROLES, "dim_date_full": SHIPMENT_DATE_ROLES},
}


def _project(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in column_names(GOLD_DDL[table])])


def with_calendar_parts(keyed_days: DataFrame) -> DataFrame:
    return keyed_days.select("dateKey", "fullDate", *[c.alias(name) for name, c in date_parts("fullDate").items()])


def order_days(order: DataFrame) -> DataFrame:
    """Distinct calendar days of the non-NULL order timestamps (one scan, partial aggregation)."""
    days = order.select(F.explode(F.array(*[F.col(c).cast("date") for c in ORDER_TIMES])).alias("fullDate"))
    return days.where(F.col("fullDate").isNotNull()).distinct()


def with_further_numbers(rows: DataFrame, known: DataFrame, key: str, natural: str, count: int) -> DataFrame:
    """Rows with the numbers of the ``count`` known records; new records get the next ones."""
    # Known and new rows both come from this join, so it is written instead of done twice.
    joined = saved(rows.join(known, natural, "left").select(key, *rows.columns), "known-records")
    new, _ = number_rows(joined.where(F.col(key).isNull()).drop(key), key, [natural], start=count + 1)
    return joined.where(F.col(key).isNotNull()).unionByName(new)


@dataclass
class Star:
    """Builds the gold tables from the silver tables of one run; the full calendar needs the raw feeds too."""

    silver: Mapping[str, DataFrame]
    published: Mapping[str, DataFrame] = field(default_factory=dict)
    moved: dict[str, DataFrame] = field(default_factory=dict)
    feeds: Mapping[str, DataFrame] = field(default_factory=dict)
    # Queries that only join facts to dimensions can skip numbering the facts themselves.
    number_facts: bool = True

    def _number(self, name: str, df: DataFrame, order_by, unique: bool = True) -> DataFrame:
        if not self.number_facts and name not in DIMENSIONS:
            return df.withColumn(GOLD_KEYS[name][0], F.lit(None).cast("long"))
        if GOLD_KEYS[name][1]:
            return self._dimension(name, df)
        return number_rows(df, GOLD_KEYS[name][0], order_by, unique_order=unique)[0]

    def _dimension(self, name: str, df: DataFrame, identifiers: DataFrame | None = None) -> DataFrame:
        """Number records by identifier; ``identifiers`` are those of ``df``, where they are had for less work."""
        key, natural = GOLD_KEYS[name]
        identifiers = (df if identifiers is None else identifiers).select(natural)
        if name in self.published:
            old = self.published[name].select(natural, key)
            found = identifiers.join(old, natural, "left").agg(F.count(key).alias("known"), F.count_if(F.col(key).isNull()).alias("new")).first()
            if (count := old.count()) == found["known"]:
                return with_further_numbers(df, old, key, natural, count) if found["new"] else df.join(old, natural, "left").select(key, *df.columns)
            self.moved[name] = old
        # Only the identifiers are sorted and numbered; the rows find their numbers as they are written.
        numbers, _ = number_rows(identifiers, key, [natural])
        return df.join(numbers, natural, "left").select(key, *df.columns)

    # -- dimensions ------------------------------------------------------------------------

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._dimension("dim_product", self.silver["product"])

    @cached_property
    def dim_organization(self) -> DataFrame:
        return self._dimension("dim_organization", self.silver["organization"])

    @cached_property
    def dim_location(self) -> DataFrame:
        return self._dimension("dim_location", self.silver["location"])

    @cached_property
    def dim_date(self) -> DataFrame:
        # A few thousand days: written, so that the orders are read for them only once.
        return with_calendar_parts(self._dimension("dim_date", saved(order_days(self.silver["order"]), "order-days")))

    @cached_property
    def dim_date_full(self) -> DataFrame:
        days = full_calendar_days(self.feeds["order"], self.feeds["shipment"], self.feeds["supply_plan"])
        return with_calendar_parts(self._dimension("dim_date_full", saved(days, "calendar-days")))

    # -- facts -----------------------------------------------------------------------------

    def resolve(self, fact: DataFrame, references: Mapping[str, Mapping[str, str]]) -> DataFrame:
        """Add the key columns of ``references`` (see FACT_REFERENCES) to the rows of a fact.

        Small dimensions come first: they are looked up without a shuffle, and rows that are shuffled to meet a large
        one then hold short keys in place of times and site identifiers.
        """
        columns = [*fact.columns, *(key for roles in references.values() for key in roles.values())]
        for name, roles in sorted(references.items(), key=lambda r: LOOKUP_ORDER.index(r[0])):
            dim, (key, natural) = self.table(name), GOLD_KEYS[name]
            fact = date_key_join(fact, dim, roles) if natural == "fullDate" else role_playing_join(fact, dim, natural, key, roles)
        return fact.select([F.col(f"`{c}`") for c in columns])

    def _fact(self, name: str, rows: DataFrame, order_by: list[str], unique: bool = True) -> DataFrame:
        references, (key, natural) = FACT_REFERENCES[name], GOLD_KEYS[name]
        if self.number_facts and natural:
            # Rows are shuffled to meet their own numbers; by then, short keys stand in for the identifiers and times they name.
            looked_up = self.resolve(rows, references).select([c for c in column_names(GOLD_DDL[name]) if c != key])
            return _project(self._dimension(name, looked_up, rows), name)
        if natural:
            named = {c for roles in references.values() for c in roles}
            rows = rows.select([c for c in rows.columns if c in named or c in column_names(GOLD_DDL[name])])
        return _project(self.resolve(self._number(name, rows, order_by, unique), references), name)

    @cached_property
    def dim_supply_plan(self) -> DataFrame:
        return self._fact("dim_supply_plan", self.silver["supply_plan"], column_names(SILVER_DDL["supply_plan"]), unique=False)

    @cached_property
    def dim_shipment(self) -> DataFrame:
        return self._fact("dim_shipment", self.silver["shipment"], ["shipmentIdentifier"])

    @cached_property
    def fact_order(self) -> DataFrame:
        return self._fact("fact_order", self.silver["order"], ["orderIdentifier"])

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return self._fact("fact_inventory", self.silver["inventory"], column_names(SILVER_DDL["inventory"]), unique=False)

    # -- the design's extended star: full calendar, shipment and plan-cycle facts ----------------

    @cached_property
    def fact_shipment_measures(self) -> DataFrame:
        """Shipments from the raw feed with status, line count, weight and units, and 8 date keys."""
        times = self.feeds["shipment"].withColumns({c: parse_timestamp(c) for c in SHIPMENT_TIMES_ALL})
        return self._fact("fact_shipment_measures", times, ["shipmentIdentifier"])

    @cached_property
    def fact_supply_plan_cycles(self) -> DataFrame:
        """Every raw plan row with its planning cycle, product, location and full-calendar date keys."""
        roles = {
            "dim_product": {"partNumber": "productKey"},
            "dim_location": {"locationIdentifier": "locationKey"},
            "dim_date_full": {"startDate": "startDateKey"},
        }
        return _project(self.resolve(self.feeds["supply_plan"], roles), "fact_supply_plan_cycles")

    @cached_property
    def fact_shipment_line(self) -> DataFrame:
        lines = self.resolve(manifest_lines(self.feeds["shipment"]), {"dim_product": {"partNumber": "productKey"}})
        return _project(lines, "fact_shipment_line")

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in GOLD_TABLES}


def table_checks(df: DataFrame, name: str, parent_sizes: Mapping[str, int]) -> dict:
    """All integrity measures of one gold table in a single aggregation job."""
    key, natural = GOLD_KEYS[name]
    fks = GOLD_FOREIGN_KEYS.get(name, {})
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count(key).alias("keys"),
        F.sum(F.col(key).cast("decimal(38,0)")).alias("key_sum"),
        F.min(key).alias("lo"),
        F.max(key).alias("hi"),
    ]
    if natural is None:
        aggs.append(F.count_distinct(key).alias("distinct_keys"))
    else:
        # One distinct count per table, so that its rows aren't multiplied; the keys' sum tells if one was given twice.
        aggs += [F.count(natural).alias("naturals"), F.count_distinct(natural).alias("distinct_naturals")]
    for c, parent in fks.items():
        n = parent_sizes[parent]
        aggs.append(F.count_if(F.col(c).isNotNull() & ((F.col(c) < 1) | (F.col(c) > F.lit(n)))).alias(f"bad_{c}"))
    if fks:
        any_null = F.lit(False)
        for c in fks:
            any_null = any_null | F.col(c).isNull()
        aggs.append(F.count_if(any_null).alias("null_keys"))
    if name == "dim_supply_plan":
        aggs += [F.count_if(F.col("productKey").isNull()).alias("no_product"), F.count_if(F.col("locationKey").isNull()).alias("no_location")]
    return df.agg(*aggs).first().asDict()


def validate_gold(tables: Mapping[str, DataFrame]) -> dict[str, dict]:
    """Check every gold table; returns per table its row count and rows with a NULL foreign key.

    Fails with ``IntegrityError`` on a surrogate key that is not exactly 1..N, a NULL or
    repeated natural key, a foreign key outside its parent's key range (keys are dense, so
    that is the same as naming no parent row) or a supply plan without product or location.
    """
    sizes: dict[str, int] = {}
    report: dict[str, dict] = {}
    for name in sorted(tables, key=lambda t: t in GOLD_FOREIGN_KEYS):
        m = table_checks(tables[name], name, sizes)
        n = m["rows"]
        key, natural = GOLD_KEYS[name]
        if n and not (m["keys"] == m.get("distinct_keys", n) == n and m["lo"] == 1 and m["hi"] == n and 2 * m["key_sum"] == n * (n + 1)):
            raise IntegrityError(f"{name}.{key} is not a dense key 1..{n}: {m}")
        if natural is not None and not (m["naturals"] == m["distinct_naturals"] == n):
            raise IntegrityError(f"{name}.{natural} is not a unique, non-NULL key: {m}")
        broken = {k[4:]: v for k, v in m.items() if k.startswith("bad_") and v}
        if broken:
            raise IntegrityError(f"{name} has foreign keys that name no parent row: {broken}")
        if m.get("no_product") or m.get("no_location"):
            raise IntegrityError(
                f"supply plans with unknown product ({m['no_product']}) or location ({m['no_location']})"
            )
        sizes[name] = n
        report[name] = {"row_count": n, "null_keys": m.get("null_keys", 0)}
    return report


def full_calendar_days(order: DataFrame, shipment: DataFrame, supply_plan: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest order, shipment or plan date, gaps included.

    Shipment time text is read as silver reads it, but a missing arrival stays NULL (no 1970
    default).  Only the two bounds reach the driver-free ``sequence``: the bounds are found by
    one aggregation per feed, and the day rows are generated from a one-row frame.
    """
    order_bounds = order.select(
        F.least(*[F.col(c).cast("date") for c in ORDER_TIMES]).alias("lo"),
        F.greatest(*[F.col(c).cast("date") for c in ORDER_TIMES]).alias("hi"),
    )
    ship_days = [parse_timestamp(c).cast("date") for c in SHIPMENT_TIMES_ALL]
    ship_bounds = shipment.select(F.least(*ship_days).alias("lo"), F.greatest(*ship_days).alias("hi"))
    plan_bounds = supply_plan.select(F.col("startDate").alias("lo"), F.col("startDate").alias("hi"))
    bounds = order_bounds.unionByName(ship_bounds).unionByName(plan_bounds).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("fullDate"))


def manifest_lines(shipment: DataFrame) -> DataFrame:
    """One row per entry of a shipment's manifest, such as 'PN000000001 x24'.

    Entries are separated by ';' and numbered from 1; empty ones don't count.  An entry of any other form
    keeps its whole text as the part number and has no quantity.
    """
    entries = F.filter(F.transform(F.split("manifest", ";"), trim_ws), lambda e: e != "")
    lines = shipment.select("shipmentIdentifier", F.posexplode(entries).alias("position", "entry"))
    form = r"^(\S+) x([0-9]+)$"
    listed = F.col("entry").rlike(form)
    return lines.select(
        "shipmentIdentifier",
        (F.col("position") + 1).alias("lineNumber"),
        F.when(listed, F.regexp_extract("entry", form, 1)).otherwise(F.col("entry")).alias("partNumber"),
        F.when(listed, F.regexp_extract("entry", form, 2).try_cast("long")).alias("quantity"),
    )
