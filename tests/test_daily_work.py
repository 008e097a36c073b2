"""One-day runs, appended text logs, order states and price versions on small made-up logs."""

from __future__ import annotations

import json
import os
from decimal import Decimal

from edulake.plans import intake, quiz, sales
from edulake.session import scratch_dir, settings
from edulake.sources.warehouse import Warehouse
from helpers import diff, spark_bag


def _files(folder: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder)
            for f in names if f.endswith(".parquet")}


def test_quiz_days_one_by_one_equal_the_full_run(spark, small_dir, fresh_dir):
    wh = Warehouse(spark, fresh_dir)
    full = quiz.paper_pass_rate(spark, small_dir, Warehouse(spark, scratch_dir(spark, "full")))
    days = sorted(r.dt for r in full.select("dt").distinct().collect() if r.dt)[:2]
    assert len(days) == 2
    quiz.quiz_warehouse_day(spark, small_dir, days[0], wh)
    first = {f: t for f, t in _files(fresh_dir).items() if f"dt={days[0]}" in f and "/dim/" not in f}
    quiz.quiz_warehouse_day(spark, small_dir, days[1], wh)
    again = quiz.quiz_warehouse_day(spark, small_dir, days[1], wh)
    assert spark_bag(again) == spark_bag(full.where(f"dt = '{days[1]}'"))
    # The first day's files are as they were, and the table holds both days once.
    assert first and first.items() <= _files(fresh_dir).items()
    got, want = spark_bag(wh.read("report/paper_pass_rate")), spark_bag(full.where(f"dt IN {tuple(days)}"))
    assert got == want, diff(got, want)


def _write(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write("".join(lines))


def test_each_text_log_is_appended_once(spark, fresh_dir):
    # Lines made up for the test: one holds a line break inside the object, one has no site, one is repeated.
    wh, folder = Warehouse(spark, fresh_dir), scratch_dir(spark, "logs")
    row = json.dumps({"orderid": "o1", "dt": "20260301", "dn": "a"})
    _write(folder, "1.log", [row + "\n", row + "\r", '{"orderid":\n"o2"}\r\n', '{"orderid":"o3","dt":"20260301","dn":""}'])
    folders = {"cart": folder, "course_pay": folder + "-missing", "unknown": folder}
    want = {("cart", "20260301", "a", 2): 1, ("cart", "20260301", "", 1): 1}
    assert spark_bag(intake.append_text_logs(wh, folders)) == want
    assert spark_bag(intake.append_text_logs(wh, folders)) == want
    before = _files(fresh_dir)
    # A file much older than the first is new all the same.
    _write(folder, "0.log", [row + "\n", '{"orderid":"o4"}\n'])
    os.utime(os.path.join(folder, "0.log"), (1e9, 1e9))
    got = spark_bag(intake.append_text_logs(wh, folders))
    assert got == {("cart", "20260301", "a", 3): 1, ("cart", "20260301", "", 1): 1, ("cart", None, None, 1): 1}
    assert before.items() <= _files(fresh_dir).items()
    assert sorted(r.orderid for r in intake.appended_rows(wh, "cart").collect()) == ["o1", "o1", "o1", "o3", "o4"]


def test_order_states(spark):
    carts = spark.createDataFrame(
        [("settled", "20260301", "2.5", "0.5"), ("settled", "20260301", "2.5", "0.5"), ("settled", "20260302", "1", "1"),
         ("short", "d", "3", "1"), ("over", "d", "3", None), ("unpaid", "d", "0.0001", "0.5"), (None, "d", "1", "1")],
        "orderid string, dt string, a string, b string").selectExpr(
        "orderid", "dt", "'x' AS dn", "cast(a AS decimal(10,4)) AS sellmoney", "cast(b AS decimal(10,4)) AS discount")
    payments = spark.createDataFrame(
        [("settled", "2.25"), ("settled", "2.25"), ("short", "1"), ("short", None), ("over", "1"), ("no_cart", None)],
        "orderid string, a string").selectExpr("orderid", "'x' AS dn", "cast(a AS decimal(10,4)) AS paymoney")
    got = {r.orderid: (r.due, r.paid, r.state) for r in sales.order_state_rows(carts, payments).collect()}
    money = {"settled": ("2.25", "2.25"), "short": ("3", "1"), "over": ("0", "1"), "unpaid": ("0.0001", None),
             "no_cart": (None, "0")}
    assert got == {k: (*(None if v is None else Decimal(v) for v in vs), k) for k, vs in money.items()}


def test_price_versions(spark):
    # The price returns after another one; the third has no price and the last is no date.
    days = [("20260301", "5"), ("20260301", "6"), ("20260302", "5.0"), ("20260303", None), ("20260305", "7"), ("20260306", "5"),
            ("20260399", "1")]
    courses = spark.createDataFrame(days, "dt string, m string").selectExpr(
        "1 AS courseid", "'x' AS dn", "dt", "cast(m AS decimal(10,4)) AS money")
    got = sorted((r.start_time, r.end_time, int(r.money)) for r in sales.price_version_rows(courses).collect())
    assert got == [("2026-03-01", "2026-03-05", 5), ("2026-03-05", "2026-03-06", 7), ("2026-03-06", "9999-12-31", 5)]


def test_rows_of_one_task_and_day_reach_several_writers(spark, fresh_dir):
    rows = spark.range(20_000).coalesce(1).selectExpr("id", "sha2(string(id), 256) AS text", "'20260301' AS dt", "'a' AS dn")
    sizes = ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")
    with settings(spark, {f"spark.sql.adaptive.{name}": "64k" for name in sizes}):
        wh = Warehouse(spark, fresh_dir)
        assert spark_bag(wh.write(rows, "dealt", slots=16)) == spark_bag(rows)
        assert len(_files(wh.path("dealt"))) > 3
