"""Member warehouse: reference SQL, history invariants and reruns."""

from __future__ import annotations

from decimal import Decimal

import pytest

from edulake.functions import columns as C
from edulake.operators import history as H
from edulake.plans import members as M
from edulake.sources.warehouse import Warehouse
from helpers import diff, duckdb_bag, spark_bag

TABLES = ["members", "member_regtypes", "member_ads", "member_websites", "member_payments", "vip_levels"]

CASES = [
    (M.member_wide, M.MEMBER_WIDE_SQL),
    (M.registrations_by_url, M.REGISTRATIONS_BY_URL_SQL),
    (M.member_daily_payment, M.MEMBER_DAILY_PAYMENT_SQL),
    (M.member_payment_history, M.MEMBER_PAYMENT_HISTORY_SQL),
    (M.member_payment_history_rebuild, M.MEMBER_PAYMENT_HISTORY_SQL),
    (M.member_history_as_of, M.MEMBER_HISTORY_AS_OF_SQL),
    (M.member_profile_latest, M.MEMBER_PROFILE_LATEST_SQL),
    (M.campaign_conversion, M.CAMPAIGN_CONVERSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("which", ["odd", "small"])
def test_member_job_matches_reference(spark, odd_dir, small_dir, which, job, sql):
    d = odd_dir if which == "odd" else small_dir
    got = spark_bag(job(spark, d))
    want = duckdb_bag(sql, d, TABLES)
    assert got == want, diff(got, want)


def _payments(spark, rows):
    return spark.createDataFrame(rows, "uid bigint, paymoney string, vip_id bigint, dt string, dn string")


def test_history_example(spark):
    vip = spark.createDataFrame([(1, "Gold", "webA")], "vip_id bigint, vip_level string, dn string")
    pays = _payments(spark, [(7, "10", 1, "20190722", "webA"), (7, "5", 1, "20190723", "webA"),
                             (7, "1", 1, "20190725", "webA")])
    rows = sorted((r.paymoney, r.start_time, r.end_time) for r in H.extend(H.day_totals(pays, vip)).collect())
    assert rows == [(Decimal("10.0000"), "2019-07-22", "2019-07-23"), (Decimal("15.0000"), "2019-07-23", "2019-07-25"),
                    (Decimal("16.0000"), "2019-07-25", "9999-12-31")]


def test_days_added_one_by_one_equal_all_days_at_once(spark, small_dir, fresh_dir):
    wh = Warehouse(spark, fresh_dir)
    days = sorted(r[0] for r in M._t(spark, small_dir, "member_payments").select("dt").distinct().collect())
    for d in days[-4:]:
        M.history_through(spark, small_dir, d, wh)
    daily = spark_bag(H.HistoryStore(wh).versions())
    rebuilt = spark_bag(M.history_through(spark, small_dir, days[-1], Warehouse(spark, fresh_dir + "-r"), rebuild=True))
    assert daily == rebuilt, diff(daily, rebuilt)
    # Running the latest day again changes nothing, and running an earlier one ends the history there.
    assert spark_bag(M.history_through(spark, small_dir, days[-1], wh)) == daily
    opened = H.HistoryStore(wh).open_versions()
    assert opened.groupBy("uid", "dn").count().where("count > 1").count() == 0
    earlier = M.history_through(spark, small_dir, days[-2], wh)
    assert earlier.agg({"start_time": "max"}).first()[0] < C.compact_day_to_iso_text(days[-1])


def test_history_keeps_exact_sums_and_survives_a_failed_run(spark, fresh_dir):
    vip = spark.createDataFrame([(1, "Gold", "webA")], "vip_id bigint, vip_level string, dn string")
    totals = H.day_totals(_payments(spark, [(7, "0.00005", 1, d, "webA") for d in ("20260302", "20260303")]), vip)
    store = H.HistoryStore(Warehouse(spark, fresh_dir))
    store.add("20260302", totals.where("dt = '20260302'"))
    merged = spark_bag(store.add("20260303", totals.where("dt = '20260303'"), store.last_before("20260303")))
    assert merged == spark_bag(H.HistoryStore(Warehouse(spark, fresh_dir + "-r")).add("20260303", totals))
    assert {r.paymoney for r in store.versions().where("end_time = '9999-12-31'").collect()} == {Decimal("0.0001")}
    assert store.versions()._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2  # open and closed versions
    # Made up for the test: a run that fails while it writes.
    with pytest.raises(Exception):
        store.add("20260304", totals.selectExpr("uid", "dn", "'20260304' as dt", "vip_level", "raise_error('stop') as total"))
    assert spark_bag(store.versions()) == merged
    assert [r.start_time for r in H.as_of(store.versions(), "2026-03-02").collect()] == ["2026-03-02"]


def test_member_warehouse_rerun_leaves_tables_unchanged(spark, small_dir):
    first = spark_bag(M.member_warehouse_run(spark, small_dir))
    wh = Warehouse.for_inputs(spark, small_dir)
    wide = spark_bag(wh.read("wide/member"))
    hist = spark_bag(H.HistoryStore(wh).versions())
    assert spark_bag(M.member_warehouse_run(spark, small_dir)) == first
    assert spark_bag(wh.read("wide/member")) == wide
    assert spark_bag(H.HistoryStore(wh).versions()) == hist


def test_profile_upsert_replaces_only_changed_profiles(spark, small_dir, fresh_dir):
    import glob
    import os

    from pyspark.sql import functions as F

    wh = Warehouse(spark, fresh_dir)
    members = M._t(spark, small_dir, "members")
    last = M.latest_day(members)
    earlier = members.where(F.col("dt") < last)
    first = spark_bag(M.member_profile_latest(spark, small_dir, wh=wh, members=earlier))
    root = os.path.join(fresh_dir.replace("file:", ""), "current", "member_profile")
    before = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(root, "dn=*", "bucket=*", "*.parquet"))}
    # A rerun on the same input writes nothing.
    assert spark_bag(M.member_profile_latest(spark, small_dir, wh=wh, members=earlier)) == first
    after = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(root, "dn=*", "bucket=*", "*.parquet"))}
    assert after == before
    # Adding the last day gives the profiles of all days.
    full = spark_bag(M.member_profile_latest(spark, small_dir, wh=wh, members=members))
    assert full == duckdb_bag(M.MEMBER_PROFILE_LATEST_SQL, small_dir, TABLES)
