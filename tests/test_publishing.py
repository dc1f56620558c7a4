"""Published master tables: one current version under a fixed name, read back from the catalog."""

from __future__ import annotations

from shoplytics import jobs
from shoplytics.sources.sinks import publish_table


def test_a_new_version_replaces_the_last_one_and_spares_its_readers(spark):
    old = publish_table(spark.range(3), "published_numbers")
    new = publish_table(spark.range(5), "published_numbers")
    assert (old.count(), new.count(), spark.table("published_numbers").count()) == (3, 5, 5)
    publish_table(spark.range(2).selectExpr("id", "array(id) AS `more of it`"), "published_numbers")
    assert sorted(map(tuple, spark.table("published_numbers").collect())) == [(0, [0]), (1, [1])]


def test_jobs_publish_what_they_return(spark, small_tables_dir):
    for job, tables in {
        jobs.order_export_ingest: ["current_order_lines"],
        jobs.product_master: ["product_master"],
        jobs.cross_sell_gaps: ["cross_sell_gaps", "basket_rules"],
    }.items():
        for _ in range(2):
            returned = job(spark, small_tables_dir)
        assert spark.table(tables[0]).exceptAll(returned).isEmpty() and returned.exceptAll(spark.table(tables[0])).isEmpty()
        assert all(not spark.table(name).isEmpty() for name in tables)


def test_refresh_counts_the_current_tables(spark, small_tables_dir):
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in jobs.master_tables_refresh(spark, small_tables_dir).collect()}
    assert counts == {name: spark.table(name).count() for name in counts} and len(counts) == 4
