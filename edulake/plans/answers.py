"""Reports over the clean answer fact, plus its storage maintenance jobs.

All reports read every answer of every day, repeats included.  They are
single aggregations that combine map-side; distinct counts use Spark's
two-level distinct aggregation, and the approximate ones use mergeable
sketches so that a hot paper costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edulake.functions import columns as C
from edulake.operators.days import calendar_day
from edulake.plans.quiz import CLEAN_TABLE_SQL, answer_rows, clean_table
from edulake.sources import tables as T
from edulake.sources.jsonlines import is_json_object
from edulake.sources.warehouse import Warehouse

TOP_MISSED_K = 20

# DuckDB SQL stating what the exact reports return, for tests.
_ANSWERS = f"WITH a AS ({CLEAN_TABLE_SQL['answer']})"
QUESTION_ERROR_RATE_SQL = f"""{_ANSWERS}
SELECT questionid, dn, count(*) AS attempts, count(*) FILTER (WHERE istrue = '0') AS wrong,
       (count(*) FILTER (WHERE istrue = '0'))::DOUBLE / count(*) AS error_rate
FROM a WHERE istrue IN ('0', '1') GROUP BY questionid, dn"""
TOP_MISSED_QUESTIONS_SQL = f"""{_ANSWERS},
w AS (SELECT dn, questionid, count(*) AS wrong FROM a WHERE istrue = '0' GROUP BY dn, questionid),
r AS (SELECT dn, row_number() OVER (PARTITION BY dn ORDER BY wrong DESC, questionid ASC NULLS FIRST) AS rank,
             questionid, wrong FROM w)
SELECT dn, rank::INTEGER AS rank, questionid, wrong FROM r WHERE rank <= {TOP_MISSED_K}"""
PAPER_SCORE_SUMMARY_SQL = f"""{_ANSWERS}
SELECT paperviewid, dt, dn, count(*) AS answers, count(score) AS scored,
       sum(score)::DOUBLE / count(score) AS avg_score, min(score) AS min_score, max(score) AS max_score
FROM a GROUP BY paperviewid, dt, dn"""
DAILY_ACTIVE_LEARNERS_SQL = f"""{_ANSWERS}
SELECT dt, dn, count(DISTINCT userid) AS learners, count(*) AS answers FROM a GROUP BY dt, dn"""
LATE_ANSWERS_BY_DAY_SQL = f"""{_ANSWERS},
l AS (SELECT *, coalesce(regexp_full_match(lasttime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                         AND try_strptime(lasttime, '%Y-%m-%d %H:%M:%S')::DATE < try_strptime(dt, '%Y%m%d')::DATE,
                         false) AS late FROM a)
SELECT dt, dn, count(*) AS answers, count(*) FILTER (WHERE late) AS late,
       min(lasttime) FILTER (WHERE late) AS earliest_late
FROM l GROUP BY dt, dn"""
LEARNER_RETENTION_SQL = f"""{_ANSWERS},
d AS (SELECT DISTINCT userid, dn, dt, try_strptime(dt, '%Y%m%d')::DATE AS day FROM a
      WHERE userid IS NOT NULL AND dn IS NOT NULL AND regexp_full_match(dt, '[0-9]{{8}}')
        AND try_strptime(dt, '%Y%m%d') IS NOT NULL),
f AS (SELECT userid, dn, min(dt) AS first_day, min(day) AS first FROM d GROUP BY userid, dn),
c AS (SELECT first_day, dn, count(*) AS cohort FROM f GROUP BY first_day, dn)
SELECT f.first_day, f.dn, (d.day - f.first)::INTEGER AS days_later, any_value(c.cohort) AS cohort, count(*) AS active,
       count(*)::DOUBLE / any_value(c.cohort) AS retention
FROM d JOIN f USING (userid, dn) JOIN c ON c.first_day = f.first_day AND c.dn = f.dn GROUP BY ALL"""
QUESTION_ITEM_ANALYSIS_SQL = f"""{_ANSWERS},
j AS (SELECT questionid, dn, istrue::INTEGER AS r, score FROM a
      WHERE questionid IS NOT NULL AND dn IS NOT NULL AND istrue IN ('0', '1') AND score BETWEEN 0 AND 100)
SELECT questionid, dn, count(*) AS attempts, avg(r) AS correct_share, avg(score) FILTER (WHERE r = 1) AS score_right,
       avg(score) FILTER (WHERE r = 0) AS score_wrong,
       CASE WHEN min(r) < max(r) AND min(score) < max(score) THEN round(corr(r, score::DOUBLE), 3) END AS discrimination
FROM j GROUP BY questionid, dn"""
# Theta sketches keep every distinct hash up to 2^12 entries, so small
# groups are counted exactly and large ones within about 2%.
THETA_LG_ENTRIES = 12
QUANTILE_ACCURACY = 10_000


def error_rate_rows(answers: DataFrame) -> DataFrame:
    """Per (questionid, dn): attempts with istrue '0' or '1', wrong ones, and their share."""
    judged = answers.where(F.col("istrue").isin("0", "1"))
    agg = (judged.groupBy("questionid", "dn")
                 .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("istrue") == "0").alias("wrong")))
    return agg.select("questionid", "dn", "attempts", "wrong",
                      (F.col("wrong") / F.col("attempts")).cast("double").alias("error_rate"))


def question_error_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    return error_rate_rows(answer_rows(spark, input_dir))


def top_missed_rows(answers: DataFrame, k: int = TOP_MISSED_K) -> DataFrame:
    """Per site, the k questions answered wrong most often (ties to the lower id).

    The ranking filter lets Spark keep a partial top-k per task before the
    shuffle, so each site's final ranking sees at most k rows per task.
    """
    wrong = (answers.where(F.col("istrue") == "0")
                    .groupBy("dn", "questionid").agg(F.count(F.lit(1)).alias("wrong")))
    w = Window.partitionBy("dn").orderBy(F.col("wrong").desc(), F.col("questionid").asc_nulls_first())
    return (wrong.withColumn("rank", F.row_number().over(w))
                 .where(F.col("rank") <= k)
                 .select("dn", F.col("rank").cast("int"), "questionid", "wrong"))


def top_missed_questions(spark: SparkSession, input_dir: str) -> DataFrame:
    return top_missed_rows(answer_rows(spark, input_dir))


def approx_learner_rows(answers: DataFrame) -> DataFrame:
    """Per (paperviewid, dt, dn): exact answer count and a theta-sketch learner estimate."""
    return (answers.groupBy("paperviewid", "dt", "dn")
                   .agg(F.count(F.lit(1)).alias("answers"),
                        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("userid", THETA_LG_ENTRIES)),
                                   F.lit(0)).cast("bigint").alias("learners")))


def approx_distinct_learners_per_paper(spark: SparkSession, input_dir: str) -> DataFrame:
    return approx_learner_rows(answer_rows(spark, input_dir))


def score_quantile_rows(answers: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per (paperviewid, dn): score count, and approximate median and 90th percentile.

    The quantiles are values of the group, within rank error n/accuracy.
    """
    scored = answers.where(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (scored.groupBy("paperviewid", "dn")
                  .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
                  .select("paperviewid", "dn", "n", F.col("q")[0].cast("decimal(10,1)").alias("p50"),
                          F.col("q")[1].cast("decimal(10,1)").alias("p90")))


def approx_score_quantiles_per_paper(spark: SparkSession, input_dir: str) -> DataFrame:
    return score_quantile_rows(answer_rows(spark, input_dir))


def score_summary_rows(answers: DataFrame) -> DataFrame:
    """Per (paperviewid, dt, dn): answers, scored answers, mean, lowest and highest score."""
    return (answers.groupBy("paperviewid", "dt", "dn")
                   .agg(F.count(F.lit(1)).alias("answers"), F.count("score").alias("scored"),
                        (F.sum("score").cast("double") / F.count("score")).alias("avg_score"),
                        F.min("score").alias("min_score"), F.max("score").alias("max_score")))


def paper_score_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return score_summary_rows(answer_rows(spark, input_dir))


def daily_active_rows(answers: DataFrame) -> DataFrame:
    """Per (dt, dn): distinct learners and answers."""
    return (answers.groupBy("dt", "dn")
                   .agg(F.count_distinct("userid").alias("learners"), F.count(F.lit(1)).alias("answers")))


def daily_active_learners(spark: SparkSession, input_dir: str) -> DataFrame:
    return daily_active_rows(answer_rows(spark, input_dir))


def late_answer_rows(answers: DataFrame) -> DataFrame:
    """Per (dt, dn): answers, answers given on a day before the one they are filed under, the earliest."""
    given = F.when(C.valid_datetime_text("lasttime"), F.to_date(F.substring("lasttime", 1, 10)))
    filed = F.try_to_date(F.col("dt"), "yyyyMMdd")
    late = F.coalesce(given < filed, F.lit(False))
    return (answers.groupBy("dt", "dn")
                   .agg(F.count(F.lit(1)).alias("answers"), F.count_if(late).alias("late"),
                        F.min(F.when(late, F.col("lasttime"))).alias("earliest_late")))


def late_answers_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    return late_answer_rows(answer_rows(spark, input_dir))


# --- storage maintenance ------------------------------------------------------------

DEFAULT_FILES_PER_PARTITION = 2
DEFAULT_CODEC = "zstd"


def compact_day_partitions(spark: SparkSession, input_dir: str,
                           files_per_partition: int = DEFAULT_FILES_PER_PARTITION) -> DataFrame:
    """Rewrite the clean answer table with at most ``files_per_partition`` files per (dt, dn)."""
    wh = Warehouse.for_inputs(spark, input_dir)
    return wh.write(answer_rows(spark, input_dir), clean_table("answer_compacted"),
                    files_per_partition=files_per_partition)


def compress_tables(spark: SparkSession, input_dir: str, codec: str = DEFAULT_CODEC) -> DataFrame:
    """Write the clean answer table with a chosen Parquet codec; returns the rows read back."""
    wh = Warehouse.for_inputs(spark, input_dir)
    return wh.write(answer_rows(spark, input_dir), clean_table(f"answer_{codec}"), compression=codec)


# --- quarantine ------------------------------------------------------------------

def raw_log_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """All raw log rows tagged by source: the quiz log's name, or answer, course, cart, payment."""
    quiz = T.read_table(spark, input_dir, T.QUIZ_LINES).select(F.col("log_name").alias("source"), "value")
    parts = [quiz]
    for source, table in (("answer", T.ANSWER_LINES), ("course", T.COURSE_LINES), ("cart", T.CART_LINES),
                          ("payment", T.PAYMENT_LINES)):
        parts.append(T.read_table(spark, input_dir, table).select(F.lit(source).alias("source"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Rows whose value is not exactly one JSON object."""
    return raw.where(~is_json_object(F.col("value")))


def quarantine_bad_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Set unreadable raw rows aside, one folder per source, and count each distinct one."""
    wh = Warehouse.for_inputs(spark, input_dir)
    bad = wh.write(quarantine_rows(raw_log_rows(spark, input_dir)), "quarantine/raw_lines",
                   partition_by=("source",), mode="replace")
    return bad.groupBy("source", "value").agg(F.count(F.lit(1)).alias("occurrences"))


def retention_rows(answers: DataFrame) -> DataFrame:
    """Per first day, site and number of days later: the cohort, its active learners and their share.

    A learner's days are gathered as a set, so repeated answers are dropped
    within each task and a learner costs at most one entry per calendar day.
    """
    seen = answers.select("userid", "dn", calendar_day().alias("day")).dropna()
    learners = seen.groupBy("userid", "dn").agg(F.min("day").alias("first"), F.collect_set("day").alias("days"))
    later = learners.select("first", "dn", F.explode("days").alias("day"))
    active = (later.groupBy("first", "dn", F.date_diff("day", "first").alias("days_later"))
                   .agg(F.count("*").alias("active")))
    # All learners of a cohort are active on its day 0.
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("active"))).over(Window.partitionBy("first", "dn"))
    return (active.withColumn("cohort", cohort)
                  .select(F.date_format("first", "yyyyMMdd").alias("first_day"), "dn", "days_later", "cohort", "active",
                          (F.col("active") / F.col("cohort")).alias("retention")))


def learner_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many learners come back each number of days after their first."""
    return retention_rows(answer_rows(spark, input_dir))


def item_rows(answers: DataFrame) -> DataFrame:
    """Per question and site: attempts, share of right answers, mean scores and how well it tells learners apart.

    ``discrimination`` is the correlation of a right answer with the score.  It
    comes from exact sums, which merge across tasks, and is null where either
    side never varies.
    """
    judged = answers.where(F.col("questionid").isNotNull() & F.col("dn").isNotNull() & F.col("istrue").isin("0", "1")
                           & F.col("score").between(0, 100))
    right, score = F.col("istrue") == "1", F.col("score")
    sums = judged.groupBy("questionid", "dn").agg(
        F.count("*").alias("n"), F.count_if(right).alias("k"), F.sum(score).alias("s"),
        F.coalesce(F.sum(F.when(right, score)), F.lit(0)).alias("sk"), F.sum(score * score).alias("ss"))
    n, k, s, sk, ss = (F.col(c).cast("decimal(18,2)") for c in ("n", "k", "s", "sk", "ss"))
    spread_right, spread_score = n * k - k * k, n * ss - s * s
    r = (n * sk - k * s).cast("double") / F.sqrt(spread_right.cast("double")) / F.sqrt(spread_score.cast("double"))
    double = {c: F.col(c).cast("double") for c in ("n", "k", "s", "sk")}
    wrong = double["n"] - double["k"]
    return sums.select(
        "questionid", "dn", F.col("n").alias("attempts"), (double["k"] / double["n"]).alias("correct_share"),
        F.when(double["k"] > 0, double["sk"] / double["k"]).alias("score_right"),
        F.when(wrong > 0, (double["s"] - double["sk"]) / wrong).alias("score_wrong"),
        F.when((spread_right > 0) & (spread_score > 0), F.round(r, 3)).alias("discrimination"))


def question_item_analysis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find questions that test badly: how hard each is and whether stronger learners get it right more often."""
    return item_rows(answer_rows(spark, input_dir))
