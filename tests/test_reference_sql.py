"""Every job that has reference SQL returns exactly the rows that SQL computes from the feeds."""

import os

import pytest

from tests.oracle import assert_same_rows
from wharfline import jobs
from wharfline.operators.quality import IntegrityError
from wharfline.plans.reference import reference_jobs, reference_sql
from wharfline.schemas import GOLD_KEYS

# Jobs whose row order is part of the result.
ORDERED = {
    "planned_quantity_by_location",
    "planned_quantity_sql_function",
    "top_vendors_by_region",
    "shipping_delay_by_region",
    "planned_volume_by_cycle",
}


# Jobs that must refuse the odd tables, whose supply plans name unknown parts and locations.
REFUSES_ORPHAN_PLANS = {"dim_supply_plan", "gold_layer_build", "warehouse_full_refresh"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", reference_jobs())
def test_job_matches_reference_sql(spark, data_dir, job, scale):
    source = os.path.join(data_dir, scale)
    # Published records keep their numbers; the SQL states those of a first build.
    for table in GOLD_KEYS:
        spark.sql(f"DROP TABLE IF EXISTS gold.{table}")
    if scale == "odd" and job in REFUSES_ORPHAN_PLANS:
        with pytest.raises(IntegrityError):
            getattr(jobs, job)(spark, source)
        return
    df = getattr(jobs, job)(spark, source)
    assert_same_rows(df, reference_sql(job), source, ordered=job in ORDERED)
