"""Published tables change all together or not at all, and published keys stay valid."""

import pytest

from wharfline.plans.layers import published_star, rekey_published
from wharfline.sources.warehouse import Warehouse


def publish(wh, value):
    build = wh.build()
    for name in ("first", "second"):
        build.stage("trial", name, wh.spark.createDataFrame([(value,)], "v int"))
    build.publish()


def held(wh):
    return [wh.table("trial", name).first().v for name in ("first", "second")]


@pytest.mark.parametrize("stopped", [False, True])
def test_a_publish_cut_short_changes_nothing(spark, monkeypatch, stopped):
    wh = Warehouse(spark)
    publish(wh, 1)
    point = Warehouse.point

    def fails(self, table, former):
        if table.name == "second":
            monkeypatch.setattr(Warehouse, "point", point)
            raise RuntimeError("stop")
        point(self, table, former)

    monkeypatch.setattr(Warehouse, "point", fails)
    if stopped:  # A process that is killed can't undo anything itself.
        monkeypatch.setattr(Warehouse, "undo_publish", lambda self: None)
    with pytest.raises(RuntimeError):
        publish(wh, 2)
    monkeypatch.undo()
    wh.build()
    assert held(wh) == [1, 1]
    publish(wh, 3)
    assert held(wh) == [3, 3]


def test_a_new_column_appears_and_a_dropped_one_goes(spark):
    wh = Warehouse(spark)
    wh.publish_one("trial", "columns", spark.range(1).selectExpr("1 a", "2 b"))
    wh.publish_one("trial", "columns", spark.range(1).selectExpr("'x' a", "3 c"))
    assert [tuple(r) for r in wh.table("trial", "columns").collect()] == [("x", 3)]
    assert wh.table("trial", "columns").columns == ["a", "c"]


def test_an_undone_publish_brings_layouts_back(spark, monkeypatch):
    wh = Warehouse(spark)
    rows = spark.range(40).selectExpr("id", "id % 3 part")

    def publish(**layout):
        build = wh.build()
        for name in ("dealt", "split"):
            build.stage("trial", name, rows, **layout.get(name, {}))
        build.publish()

    publish(dealt={"buckets": ("id", 4)}, split={"partition_by": ["part"]})
    before = [wh.current("trial", name) for name in ("dealt", "split")]
    assert before[0].buckets == ("id", 4) and before[1].partition_by == ("part",)
    monkeypatch.setattr(Warehouse, "forget_locations", lambda self: (_ for _ in ()).throw(RuntimeError("stop")))
    with pytest.raises(RuntimeError):
        publish()
    monkeypatch.undo()
    wh.build()
    assert [wh.current("trial", name) for name in ("dealt", "split")] == before
    assert [wh.table("trial", name).count() for name in ("dealt", "split")] == [40, 40]


def test_published_keys_go_on_naming_the_same_record(spark):
    wh = Warehouse(spark)
    for table in ("dim_product", "dim_location", "fact_inventory"):
        spark.sql(f"DROP TABLE IF EXISTS gold.{table}")
    products = lambda *parts: {"product": spark.createDataFrame([(p,) for p in parts], "partNumber string")}

    def build(*parts):
        run = wh.build()
        star = published_star(wh, products(*parts))
        run.stage("gold", "dim_product", star.dim_product)
        rekey_published(run, star)
        run.publish()
        return {r.partNumber: r.productKey for r in wh.table("gold", "dim_product").collect()}

    assert build("b", "c") == {"b": 1, "c": 2}
    wh.publish_one("gold", "fact_inventory", spark.createDataFrame([(7, 1), (8, 2), (9, None)], "inventoryKey long, productKey long"))
    # One that sorts first gets the next number.
    assert build("a", "b", "c") == {"b": 1, "c": 2, "a": 3}
    # Once a record is gone all are numbered anew, and published facts follow.
    assert build("a", "c") == {"a": 1, "c": 2}
    assert {r.inventoryKey: r.productKey for r in wh.table("gold", "fact_inventory").collect()} == {7: None, 8: 2, 9: None}
    for table in ("dim_product", "fact_inventory"):
        spark.sql(f"DROP TABLE gold.{table}")
