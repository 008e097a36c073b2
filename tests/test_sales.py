"""Sales warehouse: reference SQL, the four join plans on skewed and odd data, and their physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from edulake.plans import sales as Sa
from edulake.sources.warehouse import Warehouse
from helpers import diff, duckdb_bag, spark_bag

TABLES = ["course_lines", "cart_lines", "payment_lines"]

CASES = [
    (Sa.sales_detail, Sa.SALES_DETAIL_SQL),
    (Sa.sales_detail_salted, Sa.SALES_DETAIL_SQL),
    (Sa.sales_detail_broadcast, Sa.SALES_DETAIL_SQL),
    (Sa.sales_detail_bucketed, Sa.SALES_DETAIL_SQL),
    (Sa.sales_warehouse_run, Sa.SALES_DETAIL_SQL),
    (Sa.course_daily_revenue, Sa.COURSE_DAILY_REVENUE_SQL),
    (Sa.unpaid_orders, Sa.UNPAID_ORDERS_SQL),
    (Sa.repeat_payments, Sa.REPEAT_PAYMENTS_SQL),
    (Sa.sales_warehouse_day, Sa.SALES_WAREHOUSE_DAY_SQL),
    (Sa.order_reconciliation, Sa.ORDER_RECONCILIATION_SQL),
    (Sa.course_price_history, Sa.COURSE_PRICE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_sales_job_matches_reference(spark, odd_dir, job, sql):
    got = spark_bag(job(spark, odd_dir))
    want = duckdb_bag(sql, odd_dir, TABLES)
    assert got == want, diff(got, want)


def _skewed(spark):
    # Made-up rows: course 1 holds most cart lines, one line has no course, one
    # names a course not on sale, a payment lands on another site.
    courses = spark.createDataFrame(
        [(1, "c1", "d", "w"), (1, "c1-dup", "d", "w"), (2, "c2", "d", "w"), (3, "c3", "d", "x")],
        "courseid int, coursename string, dt string, dn string")
    for c in ["status", "chaptername", "edusubjectname", "teachername", "coursemanager"]:
        courses = courses.withColumn(c, courses.coursename)
    for c in ["pointlistid", "majorid", "chapterid", "edusubjectid", "teacherid"]:
        courses = courses.withColumn(c, courses.courseid)
    courses = courses.withColumn("money", courses.courseid.cast("decimal(10,4)"))
    carts = spark.createDataFrame(
        [(1, f"o{i}", "d", "w") for i in range(500)] + [(2, "o900", "d", "w"), (None, "o901", "d", "w"),
                                                         (9, "o902", "d", "w"), (3, "o903", "d", "w")],
        "courseid int, orderid string, dt string, dn string")
    carts = (carts.withColumn("discount", carts.courseid.cast("decimal(10,4)"))
                  .withColumn("sellmoney", carts.courseid.cast("decimal(10,4)"))
                  .withColumn("createtime", F.lit("2026-03-02 10:00:00").cast("timestamp")))
    pays = spark.createDataFrame([("o1", "d", "w"), ("o1", "d", "w"), ("o903", "d", "x"), (None, "d", "w")],
                                 "orderid string, dt string, dn string")
    pays = (pays.withColumn("discount", F.lit(1).cast("decimal(10,4)")).withColumn("paymoney", F.lit(2).cast("decimal(10,4)"))
                .withColumn("createtime", F.lit("2026-03-02 11:00:00").cast("timestamp")))
    return courses, carts, pays


def test_strategies_agree_on_skewed_rows(spark):
    courses, carts, pays = _skewed(spark)
    base = spark_bag(Sa.sales_detail_rows(courses, carts, pays, "auto"))
    # Course 1 has two rows (1000); o1 is paid twice (2 more); four other cart lines.
    assert sum(base.values()) == 500 * 2 + 2 + 4
    for strategy in ["salted", "broadcast"]:
        got = spark_bag(Sa.sales_detail_rows(courses, carts, pays, strategy, salts=8))
        assert got == base, diff(got, base)
    # A bound of one row forces the salted fallback of the broadcast plan.
    got = spark_bag(Sa.sales_detail_rows(courses, carts, pays, "broadcast", max_broadcast_rows=1, salts=8))
    assert got == base


def test_bucketed_join_moves_no_cart_or_payment_rows(spark, small_dir, fresh_dir):
    wh = Warehouse(spark, fresh_dir)
    carts = Sa.load_cart_bucketed(spark, small_dir, wh)
    pays = Sa.load_course_pay_bucketed(spark, small_dir, wh)
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    try:
        j = Sa._cart_side(carts).join(Sa._pay_side(pays).hint("merge"), ["orderid", "dt", "dn"], "left")
        plan = j._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "true")
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_broadcast_plan_broadcasts_courses(spark, small_dir):
    courses = Sa.load_sale_course(spark, small_dir)
    rows = Sa.sales_detail_rows(courses, Sa.cart_rows(spark, small_dir), Sa.course_pay_rows(spark, small_dir),
                                "broadcast")
    assert "BroadcastHashJoin" in rows._jdf.queryExecution().executedPlan().toString()


def test_one_day_of_the_detail_equals_that_day_of_the_full_detail(spark, small_dir):
    from edulake.plans import sales
    sales.sales_load_all(spark, small_dir)
    full = sales.sales_detail(spark, small_dir)
    day = full.agg({"dt": "max"}).first()[0]
    want = spark_bag(full.where(f"dt = '{day}'"))
    assert want and spark_bag(sales.sales_detail(spark, small_dir, day)) == want
