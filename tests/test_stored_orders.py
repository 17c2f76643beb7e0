import os

import pytest
from oracle import assert_same_rows, sql_rows

from sparkmine.plans import order_jobs as jobs
from sparkmine.plans.stored_orders import  stored_orders


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_refresh_matches_sql(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert_same_rows(jobs.refresh_enriched_orders_job(spark, folder), sql_rows(folder, jobs.REFRESH_ENRICHED_ORDERS_SQL))


@pytest.mark.parametrize("cutoff", [-1, 7, 40, 10**9])
def test_every_cutoff_gives_the_full_join(spark, sf001, scratch, cutoff):
    want = jobs.lookup_join_job(spark, sf001).select("line_id", "product_id", "payload").collect()
    report = jobs.refresh_enriched_orders_job(spark, sf001, cutoff, store=scratch)
    assert_same_rows(report.select("line_id", "product_id", "payload"), want)
    again = jobs.refresh_enriched_orders_job(spark, sf001, cutoff, store=scratch)      # the same delivery once more
    assert_same_rows(again.select("line_id", "product_id", "payload"), want)
    assert {r.change for r in again.select("change").distinct().collect()} == {"same"}
    assert again.where("NOT payload <=> old_payload").count() == 0
    assert_same_rows(stored_orders(spark, scratch), jobs.lookup_join_job(spark, sf001).collect())
