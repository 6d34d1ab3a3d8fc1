"""Reports over the published star: the star is built once, and the audit finds every kind of broken constraint."""

import os

from tests.fixtures import star_feeds
from wharfline import jobs
from wharfline.plans import layers, star_reports
from wharfline.plans.gold import Star
from wharfline.plans.silver import SILVER_BUILDERS
from wharfline.schemas import GOLD_DDL, GOLD_KEYS, GOLD_TABLES


def test_a_sound_star_breaks_no_constraint_and_is_built_once(spark, data_dir, monkeypatch):
    source = os.path.join(data_dir, "sf0.001")
    report = jobs.gold_constraint_audit(spark, source).collect()
    assert len(report) == 43
    assert sum(r.violations for r in report) == 0
    monkeypatch.setattr(layers, "stage_gold", None)
    assert {r.checked for r in jobs.gold_constraint_audit(spark, source).collect()} == {r.checked for r in report}


def test_the_audit_counts_rows_that_break_a_constraint(spark):
    star = {t: spark.createDataFrame([], GOLD_DDL[t]) for t in GOLD_TABLES}
    row = lambda table, **values: tuple(values.get(c) for c in star[table].columns)
    rows = {
        "dim_product": [row("dim_product", productKey=k, partNumber=p) for k, p in [(1, "a"), (1, "b"), (None, "b"), (2, None)]],
        "fact_inventory": [row("fact_inventory", inventoryKey=i, productKey=k) for i, k in [(1, 1), (2, 9), (3, 9), (4, None)]],
        "dim_supply_plan": [row("dim_supply_plan", supplyPlanKey=1, productKey=2)],
    }
    star |= {t: spark.createDataFrame(r, GOLD_DDL[t]) for t, r in rows.items()}
    report = star_reports.constraint_report(star_reports.constrained_values(star)).collect()
    found = {(r.table_name, r.column_name, r.constraint_type): (r.checked, r.violations) for r in report}
    assert found["dim_product", "productKey", "primary key"] == (4, 3)
    assert found["dim_product", "partNumber", "unique"] == (3, 2)
    assert found["fact_inventory", "productKey", "foreign key"] == (3, 2)
    assert found["dim_supply_plan", "productKey", "not null"] == (1, 0)
    assert found["dim_supply_plan", "locationKey", "not null"] == (1, 1)
    assert found["dim_shipment", GOLD_KEYS["dim_shipment"][0], "primary key"] == (0, 0)


def test_facts_are_numbered_with_keys_in_place_of_what_they_name(spark, monkeypatch):
    shuffled, dimension = {}, Star._dimension

    def watched(self, name, df, *rest):
        shuffled[name] = set(df.columns)
        return dimension(self, name, df, *rest)

    monkeypatch.setattr(Star, "_dimension", watched)
    star = Star({name: SILVER_BUILDERS[name](rows) for name, rows in star_feeds(spark).items()})
    for fact in ("fact_order", "dim_shipment"):
        numbers = {r[0] for r in star.table(fact).select(GOLD_KEYS[fact][0]).collect()}
        assert numbers == set(range(1, len(numbers) + 1))
        assert shuffled[fact] == set(star.table(fact).columns) - {GOLD_KEYS[fact][0]}


def test_the_audit_keeps_only_values_that_break_a_constraint(spark):
    star = {t: spark.createDataFrame([], GOLD_DDL[t]) for t in GOLD_TABLES}
    keys = spark.range(1, 101).selectExpr("id productKey", "if(id > 98, 'twice', 'p' || id) partNumber")
    star["dim_product"] = star["dim_product"].unionByName(keys, allowMissingColumns=True)
    values = star_reports.constrained_values(star)
    found = {(r.column_name, r.value, r.checked, r.violations) for r in values.where("table_name = 'dim_product'").collect()}
    assert found == {("productKey", None, 100, 0), ("partNumber", None, 98, 0), ("partNumber", "twice", 2, 2)}
