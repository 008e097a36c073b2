"""Member warehouse: the member wide table, the payment history and the sign-up URL report.

Inputs are the typed member tables.  Every lookup is first reduced to one
row per key (so duplicates never multiply money), money is summed before it
is joined, and each reduction is a hash aggregate that combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.functions import columns as C
from edulake.operators import history as H
from edulake.operators.dedup import latest_then_least_per_key, least_row_per_key
from edulake.schemas import MEMBER_COLUMNS, MEMBER_WIDE_COLUMNS
from edulake.sources import tables as T
from edulake.sources.warehouse import Warehouse

VIP_COLUMNS = ["vip_id", "vip_level", "start_time", "end_time", "last_modify_time", "max_free", "min_free",
               "next_level", "operator"]


def _least_first(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


_MONEY = ("CASE WHEN regexp_full_match(paymoney, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
          "THEN TRY_CAST(paymoney AS DECIMAL(28,8)) END")

# DuckDB SQL stating the member jobs' results for their default day (the
# latest day present), for tests.
MEMBER_WIDE_SQL = f"""
WITH d AS (SELECT max(dt) AS day FROM members),
m AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY uid, dn ORDER BY
        {_least_first([c for c in MEMBER_COLUMNS if c not in ("uid", "dn", "dt")])}) AS rn
      FROM members WHERE dt = (SELECT day FROM d)) WHERE rn = 1),
r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY uid, dn ORDER BY dt DESC,
        {_least_first(["appkey", "appregurl", "bdp_uuid", "createtime", "isranreg", "regsource", "regsourcename",
                       "websiteid"])}) AS rn FROM member_regtypes) WHERE rn = 1),
a AS (SELECT adid, dn, min(adname) AS adname FROM member_ads GROUP BY adid, dn),
w AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY siteid, dn ORDER BY
        {_least_first(["sitename", "siteurl", "delete", "createtime", "creator"])}) AS rn FROM member_websites)
      WHERE rn = 1),
pay AS (SELECT uid, dn, sum({_MONEY}) AS money FROM member_payments GROUP BY uid, dn),
pv AS (SELECT DISTINCT p.uid, p.dn, v.* EXCLUDE (dn) FROM member_payments p
       JOIN vip_levels v ON v.vip_id = p.vip_id AND v.dn = p.dn),
vs AS (SELECT uid, dn, max(vip_level) AS vip_level, min(start_time) AS vip_start_time, max(end_time) AS vip_end_time,
              max(last_modify_time) AS vip_last_modify_time, max(next_level) AS vip_next_level
       FROM pv GROUP BY uid, dn),
vl AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY uid, dn ORDER BY
        {_least_first(VIP_COLUMNS)}) AS rn FROM pv) WHERE rn = 1)
SELECT m.uid, m.ad_id, m.fullname, m.iconurl, m.lastlogin, m.mailaddr, m.memberlevel, m.password,
       pay.money::DECIMAL(20,4) AS paymoney, m.phone, m.qq, m.register, m.regupdatetime, m.unitname, m.userip,
       m.zipcode, r.appkey, r.appregurl, r.bdp_uuid, r.createtime AS reg_createtime, r.isranreg, r.regsource,
       r.regsourcename, a.adname, w.siteid, w.sitename, w.siteurl, w.delete AS site_delete,
       w.createtime AS site_createtime, w.creator AS site_creator, vl.vip_id, vs.vip_level, vs.vip_start_time,
       vs.vip_end_time, vs.vip_last_modify_time, vl.max_free AS vip_max_free, vl.min_free AS vip_min_free,
       vs.vip_next_level, vl.operator AS vip_operator, (SELECT day FROM d) AS dt, m.dn
FROM m
LEFT JOIN r ON r.uid = m.uid AND r.dn = m.dn
LEFT JOIN a ON a.adid = m.ad_id AND a.dn = m.dn
LEFT JOIN w ON w.siteid = r.websiteid AND w.dn = m.dn
LEFT JOIN pay ON pay.uid = m.uid AND pay.dn = m.dn
LEFT JOIN vs ON vs.uid = m.uid AND vs.dn = m.dn
LEFT JOIN vl ON vl.uid = m.uid AND vl.dn = m.dn"""

REGISTRATIONS_BY_URL_SQL = f"""
WITH wide AS ({MEMBER_WIDE_SQL})
SELECT appregurl, count(uid) AS num, dn, dt FROM wide GROUP BY appregurl, dn, dt"""

_DAY_TOTALS = f"""
tiers AS (SELECT vip_id, dn, min(vip_level) AS vip_level FROM vip_levels GROUP BY vip_id, dn),
t AS (SELECT p.uid, p.dn, p.dt, sum({_MONEY.replace("paymoney", "p.paymoney")}) AS total,
             max(t.vip_level) AS vip_level
      FROM member_payments p JOIN tiers t ON p.vip_id = t.vip_id AND p.dn = t.dn GROUP BY p.uid, p.dn, p.dt)"""

MEMBER_DAILY_PAYMENT_SQL = f"""
WITH {_DAY_TOTALS}
SELECT uid, total::DECIMAL(20,4) AS paymoney, vip_level, strftime(strptime(dt, '%Y%m%d'), '%Y-%m-%d') AS start_time,
       '9999-12-31' AS end_time, dn
FROM t WHERE dt = (SELECT max(dt) FROM member_payments)"""

MEMBER_PAYMENT_HISTORY_SQL = f"""
WITH {_DAY_TOTALS},
v AS (SELECT uid, dn, vip_level, total, strftime(strptime(dt, '%Y%m%d'), '%Y-%m-%d') AS start_time FROM t)
SELECT uid,
       (sum(coalesce(total, 0)) OVER (PARTITION BY uid, dn ORDER BY start_time
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(20,4) AS paymoney,
       vip_level, start_time,
       coalesce(lead(start_time) OVER (PARTITION BY uid, dn ORDER BY start_time), '9999-12-31') AS end_time, dn
FROM v"""

MEMBER_HISTORY_AS_OF_SQL = f"""
WITH h AS ({MEMBER_PAYMENT_HISTORY_SQL}),
a AS (SELECT strftime(strptime(max(dt), '%Y%m%d'), '%Y-%m-%d') AS day FROM member_payments)
SELECT uid, dn, paymoney, vip_level, start_time FROM h
WHERE start_time::DATE <= (SELECT day FROM a)::DATE AND (SELECT day FROM a)::DATE < end_time::DATE"""

MEMBER_PROFILE_LATEST_SQL = f"""
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY uid, dn ORDER BY dt DESC,
  {_least_first([c for c in MEMBER_COLUMNS if c not in ("uid", "dn", "dt")])}) AS rn FROM members) WHERE rn = 1"""

CAMPAIGN_CONVERSION_SQL = f"""
WITH m AS ({MEMBER_PROFILE_LATEST_SQL}),
pay AS (SELECT uid, dn, sum({_MONEY}) AS money FROM member_payments GROUP BY uid, dn),
a AS (SELECT adid, dn, min(adname) AS adname FROM member_ads GROUP BY adid, dn)
SELECT m.ad_id, any_value(a.adname) AS adname, m.dn, count(*) AS members, count(*) FILTER (WHERE pay.money > 0) AS payers,
       coalesce(sum(pay.money), 0)::DECIMAL(20,4) AS paid_total,
       (count(*) FILTER (WHERE pay.money > 0))::DOUBLE / count(*) AS conversion
FROM m LEFT JOIN pay ON pay.uid = m.uid AND pay.dn = m.dn LEFT JOIN a ON a.adid = m.ad_id AND a.dn = m.dn
GROUP BY m.ad_id, m.dn"""


def _t(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return T.read_table(spark, input_dir, name)


def latest_day(df: DataFrame, col: str = "dt") -> str:
    """The greatest day present (one value, computed by Spark)."""
    return df.agg(F.max(col)).first()[0]


def payment_summary(payments: DataFrame, vip_levels: DataFrame) -> DataFrame:
    """Per (uid, dn): exact total money over all days and the VIP fields of the tiers paid for.

    Payments are first reduced to one row per (uid, dn, vip_id) with their
    money, and tiers to one summary row per (vip_id, dn), so the join never
    repeats a payment.
    """
    money = C.decimal_half_up(F.col("paymoney"), 28, 8)
    per_tier = payments.groupBy("uid", "dn", "vip_id").agg(F.sum(money).alias("money"))
    tiers = (vip_levels.groupBy("vip_id", "dn")
                       .agg(F.max("vip_level").alias("t_level"), F.min("start_time").alias("t_start"),
                            F.max("end_time").alias("t_end"), F.max("last_modify_time").alias("t_modify"),
                            F.max("next_level").alias("t_next"),
                            F.min(F.struct(*VIP_COLUMNS)).alias("t_least")))
    j = per_tier.join(tiers, ["vip_id", "dn"], "left")
    return (j.groupBy("uid", "dn")
             .agg(F.sum("money").cast("decimal(20,4)").alias("paymoney"),
                  F.max("t_level").alias("vip_level"), F.min("t_start").alias("vip_start_time"),
                  F.max("t_end").alias("vip_end_time"), F.max("t_modify").alias("vip_last_modify_time"),
                  F.max("t_next").alias("vip_next_level"), F.min("t_least").alias("least")))


def member_wide_rows(members: DataFrame, regtypes: DataFrame, ads: DataFrame, websites: DataFrame,
                     payments: DataFrame, vip_levels: DataFrame, day: str) -> DataFrame:
    """One row per (uid, dn) registered on ``day``, with sign-up, ad, site, money and VIP tier."""
    m = least_row_per_key(members.where(F.col("dt") == day).select(*MEMBER_COLUMNS), ["uid", "dn"])
    r = latest_then_least_per_key(regtypes, ["uid", "dn"]).select(
        "uid", "dn", "appkey", "appregurl", "bdp_uuid", F.col("createtime").alias("reg_createtime"),
        "isranreg", "regsource", "regsourcename", "websiteid")
    a = least_row_per_key(ads.select("adid", "dn", "adname"), ["adid", "dn"])
    w = least_row_per_key(websites.select("siteid", "dn", "sitename", "siteurl", "delete", "createtime",
                                          "creator"), ["siteid", "dn"]).select(
        "siteid", "dn", "sitename", "siteurl", F.col("delete").alias("site_delete"),
        F.col("createtime").alias("site_createtime"), F.col("creator").alias("site_creator"))
    p = payment_summary(payments, vip_levels)
    j = (m.join(r, ["uid", "dn"], "left")
          .join(a, (m["ad_id"] == a["adid"]) & (m["dn"] == a["dn"]), "left").drop(a["dn"])
          .join(w, (F.col("websiteid") == w["siteid"]) & (m["dn"] == w["dn"]), "left").drop(w["dn"])
          .join(p, ["uid", "dn"], "left"))
    out = j.select(
        *[F.col(c) for c in ("uid", "ad_id", "fullname", "iconurl", "lastlogin", "mailaddr", "memberlevel",
                             "password", "paymoney", "phone", "qq", "register", "regupdatetime", "unitname",
                             "userip", "zipcode", "appkey", "appregurl", "bdp_uuid", "reg_createtime",
                             "isranreg", "regsource", "regsourcename", "adname", "siteid", "sitename",
                             "siteurl", "site_delete", "site_createtime", "site_creator")],
        F.col("least.vip_id").alias("vip_id"), "vip_level", "vip_start_time", "vip_end_time",
        "vip_last_modify_time", F.col("least.max_free").alias("vip_max_free"),
        F.col("least.min_free").alias("vip_min_free"), "vip_next_level",
        F.col("least.operator").alias("vip_operator"), F.lit(day).alias("dt"), "dn")
    return out.select(*MEMBER_WIDE_COLUMNS)


def _wide_inputs(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return [_t(spark, input_dir, n) for n in (T.MEMBERS, T.MEMBER_REGTYPES, T.MEMBER_ADS, T.MEMBER_WEBSITES,
                                               T.MEMBER_PAYMENTS, T.VIP_LEVELS)]


def build_member_wide(spark: SparkSession, input_dir: str, day: str, wh: Warehouse) -> DataFrame:
    rows = member_wide_rows(*_wide_inputs(spark, input_dir), day=day)
    return wh.write(rows, "wide/member").where(F.col("dt") == day)


def member_wide(spark: SparkSession, input_dir: str, day: str | None = None) -> DataFrame:
    """Member wide table for one day (default: the latest registration day)."""
    day = day or latest_day(_t(spark, input_dir, T.MEMBERS))
    return build_member_wide(spark, input_dir, day, Warehouse.for_inputs(spark, input_dir))


def url_report_rows(wide: DataFrame) -> DataFrame:
    """Registered members per sign-up URL, site and day; URLs compared exactly, null its own group."""
    return (wide.groupBy("appregurl", "dn", "dt").agg(F.count("uid").alias("num"))
                .select("appregurl", "num", "dn", "dt"))


def build_url_report(wide: DataFrame, wh: Warehouse) -> DataFrame:
    return wh.write(url_report_rows(wide), "report/registrations_by_url")


def registrations_by_url(spark: SparkSession, input_dir: str, day: str | None = None) -> DataFrame:
    """Registered members of one day per sign-up URL and site."""
    wh = Warehouse.for_inputs(spark, input_dir)
    day = day or latest_day(_t(spark, input_dir, T.MEMBERS))
    wide = member_wide_rows(*_wide_inputs(spark, input_dir), day=day)
    return build_url_report(wide, wh).where(F.col("dt") == day)


# --- payment history -----------------------------------------------------------

def _totals(spark: SparkSession, input_dir: str) -> DataFrame:
    return H.day_totals(_t(spark, input_dir, T.MEMBER_PAYMENTS), _t(spark, input_dir, T.VIP_LEVELS))


def member_daily_payment(spark: SparkSession, input_dir: str, day: str | None = None) -> DataFrame:
    """One day's total and top VIP level per (uid, dn), as a new open version."""
    payments = _t(spark, input_dir, T.MEMBER_PAYMENTS)
    day = day or latest_day(payments)
    t = H.day_totals(payments.where(F.col("dt") == day), _t(spark, input_dir, T.VIP_LEVELS))
    return t.select(F.col("uid").cast("bigint"), F.col("total").cast("decimal(20,4)").alias("paymoney"),
                    "vip_level", F.lit(C.compact_day_to_iso_text(day)).alias("start_time"),
                    F.lit(H.OPEN).alias("end_time"), "dn")


def history_through(spark: SparkSession, input_dir: str, day: str, wh: Warehouse,
                    store: H.HistoryStore | None = None, rebuild: bool = False) -> DataFrame:
    """The payment history through ``day``.

    All days after the latest stored run that ends before ``day`` are added in
    one pass; without such a run, or with ``rebuild``, all days are.  Running a
    day again therefore gives the same history as running it once.
    """
    store = store or H.HistoryStore(wh)
    base = None if rebuild else store.last_before(day)
    totals = _totals(spark, input_dir).where(F.col("dt") <= day)
    return store.add(day, totals.where(F.col("dt") > base.through) if base else totals, base)


def member_payment_history(spark: SparkSession, input_dir: str, day: str | None = None) -> DataFrame:
    """Payment history through ``day`` (default: the last payment day), continuing the stored one."""
    wh = Warehouse.for_inputs(spark, input_dir)
    day = day or latest_day(_t(spark, input_dir, T.MEMBER_PAYMENTS))
    return history_through(spark, input_dir, day, wh)


def member_payment_history_rebuild(spark: SparkSession, input_dir: str) -> DataFrame:
    """The whole payment history rebuilt from all payment days in one pass."""
    wh = Warehouse.for_inputs(spark, input_dir)
    store = H.HistoryStore(wh, "history/member_payment_rebuild")
    day = latest_day(_t(spark, input_dir, T.MEMBER_PAYMENTS))
    return history_through(spark, input_dir, day, wh, store, rebuild=True)


def member_history_as_of(spark: SparkSession, input_dir: str, date_iso: str | None = None) -> DataFrame:
    """Each member's version in force on a date (default: the last payment day)."""
    wh = Warehouse.for_inputs(spark, input_dir)
    last = latest_day(_t(spark, input_dir, T.MEMBER_PAYMENTS))
    hist = history_through(spark, input_dir, last, wh)
    return H.as_of(hist, date_iso or C.compact_day_to_iso_text(last))


def member_warehouse_run(spark: SparkSession, input_dir: str, day: str | None = None) -> DataFrame:
    """One day of the member warehouse: wide table, history merge, URL report.

    Returns the URL report rows of the day; a rerun leaves every table as
    after one run.
    """
    wh = Warehouse.for_inputs(spark, input_dir)
    day = day or latest_day(_t(spark, input_dir, T.MEMBERS))
    wide = build_member_wide(spark, input_dir, day, wh)
    history_through(spark, input_dir, day, wh)
    return build_url_report(wide, wh).where(F.col("dt") == day)


# --- current profiles ------------------------------------------------------------

PROFILE_BUCKETS = 16


def member_profile_latest(spark: SparkSession, input_dir: str, buckets: int = PROFILE_BUCKETS,
                          wh: Warehouse | None = None, members: DataFrame | None = None) -> DataFrame:
    """Upsert each member's latest profile into the current profile table.

    The table is partitioned by site and a hash bucket of uid; a run rewrites
    only the buckets holding a profile whose content changed, so a rerun on
    the same input writes nothing.
    """
    wh = wh or Warehouse.for_inputs(spark, input_dir)
    table = "current/member_profile"
    rows = members if members is not None else _t(spark, input_dir, T.MEMBERS)
    latest = latest_then_least_per_key(rows.select(*MEMBER_COLUMNS), ["uid", "dn"])
    bucket = F.pmod(F.xxhash64("uid"), F.lit(buckets)).cast("int")
    latest = latest.withColumn("bucket", bucket)
    if not wh.exists(table):
        return wh.write(latest, table, partition_by=("dn", "bucket"), mode="replace").drop("bucket")
    current = wh.read(table, latest.schema)
    changed = latest.exceptAll(current)
    touched = changed.select("dn", "bucket").distinct()
    kept = (current.join(touched, ["dn", "bucket"], "left_semi")
                   .join(changed.select("uid", "dn"), ["uid", "dn"], "left_anti"))
    rewrite = kept.unionByName(changed).checkpoint()
    if not rewrite.isEmpty():
        wh.write(rewrite, table, partition_by=("dn", "bucket"), mode="partitions")
    return wh.read(table, latest.schema).drop("bucket")


def conversion_rows(members: DataFrame, payments: DataFrame, ads: DataFrame) -> DataFrame:
    """Per ad campaign and site: members, those who paid, their share and all money paid.

    Payments are summed per member before the join, so a member counts once
    however often they paid; campaigns get their names after they are summed.
    """
    current = latest_then_least_per_key(members.select(*MEMBER_COLUMNS), ["uid", "dn"]).select("uid", "dn", "ad_id")
    money = payments.groupBy("uid", "dn").agg(F.sum(C.decimal_half_up(F.col("paymoney"), 28, 8)).alias("money"))
    paid = current.join(money, ["uid", "dn"], "left").groupBy("ad_id", "dn").agg(
        F.count("*").alias("members"), F.count_if(F.col("money") > 0).alias("payers"),
        F.coalesce(F.sum("money"), F.lit(0)).cast("decimal(20,4)").alias("paid_total"))
    names = ads.groupBy(F.col("adid").alias("ad_id"), "dn").agg(F.min("adname").alias("adname"))
    return paid.join(names, ["ad_id", "dn"], "left").select(
        "ad_id", "adname", "dn", "members", "payers", "paid_total", (F.col("payers") / F.col("members")).alias("conversion"))


def campaign_conversion(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many members of each ad campaign went on to pay, and how much they brought in."""
    return conversion_rows(*(_t(spark, input_dir, name) for name in (T.MEMBERS, T.MEMBER_PAYMENTS, T.MEMBER_ADS)))
