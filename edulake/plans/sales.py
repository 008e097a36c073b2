"""Sales warehouse: course, cart and payment logs to clean tables, the sales
detail table and its reports.

The detail table keeps every cart line with its course on sale and its
payment, if any: cart left join course on (courseid, dt, dn), then left
join payment on (orderid, dt, dn).  It can be planned four ways, all giving
the same rows:

``auto``       the planner's own choice; it broadcasts the course table when
               its stored size is under the broadcast threshold and adaptive
               execution splits skewed join partitions otherwise;
``salted``     keys holding a large share of cart lines are spread over many
               tasks, their course rows copied once per salt;
``broadcast``  the course table is counted and broadcast if under a bound,
               else the salted plan is used;
``bucketed``   cart and payment tables bucketed on orderid are joined with no
               shuffle, then courses are broadcast (checked) or salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edulake import schemas as S
from edulake.functions.columns import OPEN_END
from edulake.operators import joins as J
from edulake.operators.days import calendar_day, latest_day
from edulake.sources import tables as T
from edulake.sources.jsonlines import parse_log, reference_load_sql
from edulake.sources.warehouse import Warehouse

DETAIL_COLUMNS = (
    "courseid coursename status pointlistid majorid chapterid chaptername edusubjectid edusubjectname "
    "teacherid teachername coursemanager money orderid cart_discount sellmoney cart_createtime "
    "pay_discount paymoney pay_createtime dt dn"
).split()

BUCKETS = 10

# DuckDB SQL stating the rows of each clean sales table, for tests.
CLEAN_TABLE_SQL = {
    "sale_course": reference_load_sql(S.SALE_COURSE, "course_lines"),
    "course_pay": reference_load_sql(S.COURSE_PAY, "payment_lines"),
    "cart": reference_load_sql(S.CART, "cart_lines"),
}

SALES_LOAD_ALL_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({CLEAN_TABLE_SQL[name]})"
    for name in ("sale_course", "course_pay", "cart"))
SALES_LOAD_BUCKETED_ALL_SQL = " UNION ALL ".join(
    f"SELECT '{name}_cluster' AS table_name, count(*) AS rows FROM ({CLEAN_TABLE_SQL[name]})"
    for name in ("course_pay", "cart"))

SALES_DETAIL_SQL = f"""
WITH c AS ({CLEAN_TABLE_SQL["sale_course"]}), k AS ({CLEAN_TABLE_SQL["cart"]}), p AS ({CLEAN_TABLE_SQL["course_pay"]})
SELECT k.courseid, c.coursename, c.status, c.pointlistid, c.majorid, c.chapterid, c.chaptername, c.edusubjectid,
       c.edusubjectname, c.teacherid, c.teachername, c.coursemanager, c.money, k.orderid,
       k.discount AS cart_discount, k.sellmoney, k.createtime AS cart_createtime, p.discount AS pay_discount,
       p.paymoney, p.createtime AS pay_createtime, k.dt, k.dn
FROM k
LEFT JOIN c ON c.courseid = k.courseid AND c.dt = k.dt AND c.dn = k.dn
LEFT JOIN p ON p.orderid = k.orderid AND p.dt = k.dt AND p.dn = k.dn"""

COURSE_DAILY_REVENUE_SQL = f"""
WITH d AS ({SALES_DETAIL_SQL}),
e AS (SELECT *, (pay_createtime IS NOT NULL OR paymoney IS NOT NULL) AS paid FROM d)
SELECT courseid, dt, dn, count(*) AS lines, count(*) FILTER (WHERE paid) AS paid_lines,
       count(DISTINCT orderid) FILTER (WHERE paid) AS orders,
       coalesce(sum(sellmoney) FILTER (WHERE paid), 0)::DECIMAL(20,4) AS sell_total
FROM e GROUP BY courseid, dt, dn"""

UNPAID_ORDERS_SQL = f"""
WITH k AS ({CLEAN_TABLE_SQL["cart"]}), p AS ({CLEAN_TABLE_SQL["course_pay"]})
SELECT orderid, dt, dn, count(*) AS lines, sum(sellmoney)::DECIMAL(20,4) AS sell_total
FROM k WHERE orderid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.orderid = k.orderid AND p.dt = k.dt AND p.dn = k.dn)
GROUP BY orderid, dt, dn"""

REPEAT_PAYMENTS_SQL = f"""
WITH p AS ({CLEAN_TABLE_SQL["course_pay"]})
SELECT orderid, dn, count(*) AS payments, sum(paymoney)::DECIMAL(20,4) AS paymoney_total,
       min(createtime) AS first_paid, max(createtime) AS last_paid
FROM p WHERE orderid IS NOT NULL GROUP BY orderid, dn HAVING count(*) >= 2"""

SALES_WAREHOUSE_DAY_SQL = f"""
SELECT * FROM ({SALES_DETAIL_SQL}) d
WHERE dt = (SELECT max(dt) FROM ({CLEAN_TABLE_SQL["cart"]}) WHERE regexp_full_match(dt, '[0-9]{{8}}'))"""

ORDER_RECONCILIATION_SQL = f"""
WITH k AS (SELECT orderid, dn, sum(coalesce(sellmoney * discount, 0))::DECIMAL(20,4) AS due
           FROM (SELECT DISTINCT * FROM ({CLEAN_TABLE_SQL["cart"]})) GROUP BY orderid, dn),
p AS (SELECT orderid, dn, sum(coalesce(paymoney, 0))::DECIMAL(20,4) AS paid
      FROM (SELECT DISTINCT * FROM ({CLEAN_TABLE_SQL["course_pay"]})) GROUP BY orderid, dn)
SELECT orderid, dn, due, paid,
       CASE WHEN due IS NULL THEN 'no_cart' WHEN paid IS NULL THEN 'unpaid' WHEN paid < due THEN 'short'
            WHEN paid = due THEN 'settled' ELSE 'over' END AS state
FROM k FULL JOIN p USING (orderid, dn) WHERE orderid IS NOT NULL AND dn IS NOT NULL"""

COURSE_PRICE_HISTORY_SQL = f"""
WITH d AS (SELECT courseid, dn, try_strptime(dt, '%Y%m%d')::DATE AS day, min(money) AS money
           FROM ({CLEAN_TABLE_SQL["sale_course"]})
           WHERE courseid IS NOT NULL AND dn IS NOT NULL AND money IS NOT NULL AND regexp_full_match(dt, '[0-9]{{8}}')
             AND try_strptime(dt, '%Y%m%d') IS NOT NULL GROUP BY ALL),
v AS (SELECT * FROM d QUALIFY money IS DISTINCT FROM lag(money) OVER (PARTITION BY courseid, dn ORDER BY day))
SELECT courseid, dn, money, strftime(day, '%Y-%m-%d') AS start_time,
       coalesce(strftime(lead(day) OVER (PARTITION BY courseid, dn ORDER BY day), '%Y-%m-%d'), '{OPEN_END}') AS end_time
FROM v"""


# --- loads -----------------------------------------------------------------------

def sale_course_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return parse_log(T.log_lines(spark, input_dir, T.COURSE_LINES), S.SALE_COURSE)


def course_pay_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return parse_log(T.log_lines(spark, input_dir, T.PAYMENT_LINES), S.COURSE_PAY)


def cart_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return parse_log(T.log_lines(spark, input_dir, T.CART_LINES), S.CART)


def load_sale_course(spark: SparkSession, input_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Daily dumps of courses on sale to the clean sale course table."""
    wh = wh or Warehouse.for_inputs(spark, input_dir)
    return wh.write(sale_course_rows(spark, input_dir), "clean/sale_course")


def load_course_pay(spark: SparkSession, input_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Payment log lines to the clean payment table."""
    wh = wh or Warehouse.for_inputs(spark, input_dir)
    return wh.write(course_pay_rows(spark, input_dir), "clean/course_pay")


def load_cart(spark: SparkSession, input_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Cart log lines to the clean cart table."""
    wh = wh or Warehouse.for_inputs(spark, input_dir)
    return wh.write(cart_rows(spark, input_dir), "clean/cart")


def load_course_pay_bucketed(spark: SparkSession, input_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Payments into a table partitioned by (dt, dn) and bucketed and sorted on orderid."""
    wh = wh or Warehouse.for_inputs(spark, input_dir)
    return wh.write_bucketed(course_pay_rows(spark, input_dir), "course_pay_cluster", "orderid", BUCKETS)


def load_cart_bucketed(spark: SparkSession, input_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Cart lines into a table partitioned by (dt, dn) and bucketed and sorted on orderid."""
    wh = wh or Warehouse.for_inputs(spark, input_dir)
    return wh.write_bucketed(cart_rows(spark, input_dir), "cart_cluster", "orderid", BUCKETS)


def sales_load_all(spark: SparkSession, input_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """The three sales loads; one row per clean table with its row count."""
    wh = wh or Warehouse.for_inputs(spark, input_dir)
    counts = [("sale_course", wh.write_counted(sale_course_rows(spark, input_dir), "clean/sale_course")[1]),
              ("course_pay", wh.write_counted(course_pay_rows(spark, input_dir), "clean/course_pay")[1]),
              ("cart", wh.write_counted(cart_rows(spark, input_dir), "clean/cart")[1])]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def sales_load_bucketed_all(spark: SparkSession, input_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Both bucketed loads; one row per table with its row count."""
    wh = wh or Warehouse.for_inputs(spark, input_dir)
    counts = [("course_pay_cluster", wh.write_bucketed_counted(course_pay_rows(spark, input_dir),
                                                                "course_pay_cluster", "orderid", BUCKETS)[1]),
              ("cart_cluster", wh.write_bucketed_counted(cart_rows(spark, input_dir), "cart_cluster", "orderid",
                                                         BUCKETS)[1])]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


# --- detail ------------------------------------------------------------------------

def _course_side(courses: DataFrame) -> DataFrame:
    return courses.select("courseid", "dt", "dn", "coursename", "status", "pointlistid", "majorid", "chapterid",
                          "chaptername", "edusubjectid", "edusubjectname", "teacherid", "teachername",
                          "coursemanager", "money")


def _cart_side(carts: DataFrame) -> DataFrame:
    return carts.select("courseid", "orderid", F.col("discount").alias("cart_discount"), "sellmoney",
                        F.col("createtime").alias("cart_createtime"), "dt", "dn")


def _pay_side(payments: DataFrame) -> DataFrame:
    return payments.select("orderid", "dt", "dn", F.col("discount").alias("pay_discount"), "paymoney",
                           F.col("createtime").alias("pay_createtime"))


def _join_courses(cart: DataFrame, courses: DataFrame, strategy: str, max_broadcast_rows: int,
                  salts: int) -> DataFrame:
    keys = ["courseid", "dt", "dn"]
    if strategy == "auto":
        return cart.join(courses, keys, "left")
    if strategy == "broadcast":
        small = J.checked_broadcast(courses, max_broadcast_rows)
        if small is not None:
            return cart.join(small, keys, "left")
    hot = J.hot_key_hashes(cart, keys)
    return J.salted_left_join(cart, courses, keys, hot, salts)


def sales_detail_rows(courses: DataFrame, carts: DataFrame, payments: DataFrame, strategy: str = "auto",
                      max_broadcast_rows: int = J.DEFAULT_BROADCAST_ROWS, salts: int = 32) -> DataFrame:
    """Every cart row with its matching course rows and payment rows, if any."""
    cart = _cart_side(carts)
    course = _course_side(courses)
    pay = _pay_side(payments)
    if strategy == "bucketed":
        # Cart and payment sides come from tables bucketed on orderid: the
        # sort-merge join reads both bucket by bucket without an exchange.
        with_pay = cart.join(pay.hint("merge"), ["orderid", "dt", "dn"], "left")
        j = _join_courses(with_pay, course, "broadcast", max_broadcast_rows, salts)
    else:
        with_course = _join_courses(cart, course, strategy, max_broadcast_rows, salts)
        j = with_course.join(pay, ["orderid", "dt", "dn"], "left")
    return j.select(*DETAIL_COLUMNS)


def _detail(spark: SparkSession, input_dir: str, strategy: str, table: str = "wide/sales_detail",
            wh: Warehouse | None = None, from_clean: bool = False, day: str | None = None) -> DataFrame:
    wh = wh or Warehouse.for_inputs(spark, input_dir)
    if day is not None:
        courses, carts, pays = (wh.read_day(f"clean/{name}", day, rows(spark, input_dir).schema) for name, rows in (
            ("sale_course", sale_course_rows), ("cart", cart_rows), ("course_pay", course_pay_rows)))
    elif strategy == "bucketed":
        carts, pays = load_cart_bucketed(spark, input_dir, wh), load_course_pay_bucketed(spark, input_dir, wh)
        courses = load_sale_course(spark, input_dir, wh)
    elif from_clean:
        courses, carts, pays = (wh.written("clean/sale_course"), wh.written("clean/cart"), wh.written("clean/course_pay"))
    elif strategy == "broadcast":
        courses = load_sale_course(spark, input_dir, wh)
        carts, pays = cart_rows(spark, input_dir), course_pay_rows(spark, input_dir)
    else:
        courses, carts, pays = (sale_course_rows(spark, input_dir), cart_rows(spark, input_dir),
                                course_pay_rows(spark, input_dir))
    rows = sales_detail_rows(courses, carts, pays, strategy)
    conf = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(conf, None)
    spark.conf.set(conf, "false")
    try:
        return wh.write(rows, table)
    finally:
        if before is None:
            spark.conf.unset(conf)
        else:
            spark.conf.set(conf, before)


def sales_detail(spark: SparkSession, input_dir: str, day: str | None = None) -> DataFrame:
    """Sales detail table, planned by Spark (broadcast when small, skew-split otherwise).

    With a ``day``, only that day is made, from the clean tables that the loads have stored.
    """
    return _detail(spark, input_dir, "auto", day=day)


def sales_detail_salted(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sales detail table with hot course keys salted over many tasks."""
    return _detail(spark, input_dir, "salted", "wide/sales_detail_salted")


def sales_detail_broadcast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sales detail table with the course table broadcast after a size check."""
    return _detail(spark, input_dir, "broadcast", "wide/sales_detail_broadcast")


def sales_detail_bucketed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sales detail table from cart and payment tables bucketed on orderid."""
    return _detail(spark, input_dir, "bucketed", "wide/sales_detail_bucketed")


def sales_warehouse_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw sales logs to clean tables and the detail table; returns the detail rows."""
    wh = Warehouse.for_inputs(spark, input_dir)
    sales_load_all(spark, input_dir, wh)
    return _detail(spark, input_dir, "auto", wh=wh, from_clean=True)


def sales_warehouse_day(spark: SparkSession, input_dir: str, day: str | None = None,
                        wh: Warehouse | None = None) -> DataFrame:
    """One day of the sales warehouse: its clean courses, carts and payments, then its detail rows.

    The day (yyyyMMdd) is by default the latest one in the cart log.  Only this
    day's partitions are replaced, so other days keep their files and a rerun
    repeats nothing.
    """
    wh = wh or Warehouse.for_inputs(spark, input_dir)
    carts = cart_rows(spark, input_dir)
    today = F.col("dt") == F.lit(day or latest_day(carts))
    wh.write(carts.where(today), "clean/cart")
    wh.write(sale_course_rows(spark, input_dir).where(today), "clean/sale_course")
    wh.write(course_pay_rows(spark, input_dir).where(today), "clean/course_pay")
    return _detail(spark, input_dir, "auto", wh=wh, from_clean=True)


# --- reports -------------------------------------------------------------------------

def course_revenue_rows(detail: DataFrame) -> DataFrame:
    """Per (courseid, dt, dn): cart lines, paid lines, distinct paid orders and paid sell money."""
    paid = F.col("pay_createtime").isNotNull() | F.col("paymoney").isNotNull()
    return (detail.groupBy("courseid", "dt", "dn")
                  .agg(F.count(F.lit(1)).alias("lines"), F.count_if(paid).alias("paid_lines"),
                       F.count_distinct(F.when(paid, F.col("orderid"))).alias("orders"),
                       F.coalesce(F.sum(F.when(paid, F.col("sellmoney"))), F.lit(0))
                        .cast("decimal(20,4)").alias("sell_total")))


def course_daily_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    courses, carts, pays = (sale_course_rows(spark, input_dir), cart_rows(spark, input_dir),
                            course_pay_rows(spark, input_dir))
    return course_revenue_rows(sales_detail_rows(courses, carts, pays))


def unpaid_order_rows(carts: DataFrame, payments: DataFrame) -> DataFrame:
    """Cart orders with no payment of the same (orderid, dt, dn).

    Cart lines are summed per order first, so the anti join sees one row per
    order and the distinct payment keys.
    """
    keys = ["orderid", "dt", "dn"]
    per_order = (carts.where(F.col("orderid").isNotNull())
                      .groupBy(*keys)
                      .agg(F.count(F.lit(1)).alias("lines"),
                           F.sum("sellmoney").cast("decimal(20,4)").alias("sell_total")))
    paid = payments.select(*keys).where(F.col("orderid").isNotNull()).distinct()
    return per_order.join(paid, keys, "left_anti").select("orderid", "dt", "dn", "lines", "sell_total")


def unpaid_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    return unpaid_order_rows(cart_rows(spark, input_dir), course_pay_rows(spark, input_dir))


def repeat_payment_rows(payments: DataFrame) -> DataFrame:
    """Orders paid two or more times per site over all days."""
    return (payments.where(F.col("orderid").isNotNull())
                    .groupBy("orderid", "dn")
                    .agg(F.count(F.lit(1)).alias("payments"),
                         F.sum("paymoney").cast("decimal(20,4)").alias("paymoney_total"),
                         F.min("createtime").alias("first_paid"), F.max("createtime").alias("last_paid"))
                    .where(F.col("payments") >= 2))


def repeat_payments(spark: SparkSession, input_dir: str) -> DataFrame:
    return repeat_payment_rows(course_pay_rows(spark, input_dir))


def order_state_rows(carts: DataFrame, payments: DataFrame) -> DataFrame:
    """Per (orderid, dn): money due, money paid and whether they agree, over all days.

    Rows that are equal in every column are one delivery sent again; dropping
    them spreads rows by their whole content, so a hot order is already small
    when its sums meet.  Both sums are partitioned by the order, and the full
    join moves neither again.
    """
    def total(rows: DataFrame, amount: F.Column, name: str) -> DataFrame:
        once = rows.where(F.col("orderid").isNotNull() & F.col("dn").isNotNull()).distinct()
        exact = F.sum(F.coalesce(amount, F.lit(0).cast("decimal(10,4)")))
        return once.groupBy("orderid", "dn").agg(exact.cast("decimal(20,4)").alias(name))

    due = total(carts, F.col("sellmoney") * F.col("discount"), "due")
    paid = total(payments, F.col("paymoney"), "paid")
    state = (F.when(F.col("due").isNull(), "no_cart").when(F.col("paid").isNull(), "unpaid")
              .when(F.col("paid") < F.col("due"), "short").when(F.col("paid") == F.col("due"), "settled").otherwise("over"))
    return due.join(paid, ["orderid", "dn"], "full").select("orderid", "dn", "due", "paid", state.alias("state"))


def order_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """What each order owes, what was paid for it, and whether it is settled."""
    return order_state_rows(cart_rows(spark, input_dir), course_pay_rows(spark, input_dir))


def price_version_rows(courses: DataFrame) -> DataFrame:
    """Versions (courseid, dn, money, start_time, end_time) of each course's price.

    A day's price is the lowest that its dump gives.  A version opens where
    the price differs from that of the day before it in the dumps; days
    without a price change nothing.  Courses are reduced to a row per day
    before they meet in a window.
    """
    priced = courses.select("courseid", "dn", "money", calendar_day().alias("day")).dropna()
    daily = priced.groupBy("courseid", "dn", "day").agg(F.min("money").alias("money"))
    in_time = Window.partitionBy("courseid", "dn").orderBy("day")
    opened = (daily.withColumn("before", F.lag("money").over(in_time))
                   .where(F.col("before").isNull() | (F.col("before") != F.col("money"))))
    end = F.lead("day").over(in_time)
    return opened.select("courseid", "dn", "money", F.date_format("day", "yyyy-MM-dd").alias("start_time"),
                         F.coalesce(F.date_format(end, "yyyy-MM-dd"), F.lit(OPEN_END)).alias("end_time"))


def course_price_history(spark: SparkSession, input_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """The price history of every course on sale, written as a table."""
    wh = wh or Warehouse.for_inputs(spark, input_dir)
    return wh.write(price_version_rows(sale_course_rows(spark, input_dir)), "history/course_price", partition_by=(),
                    mode="replace")
