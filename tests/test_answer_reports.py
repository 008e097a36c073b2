"""Answer-fact reports against DuckDB reference SQL; sketches against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edulake.plans import answers as A
from edulake.plans.quiz import answer_rows
from helpers import diff, duckdb_bag, spark_bag

EXACT = [
    (A.question_error_rate, A.QUESTION_ERROR_RATE_SQL),
    (A.top_missed_questions, A.TOP_MISSED_QUESTIONS_SQL),
    (A.paper_score_summary, A.PAPER_SCORE_SUMMARY_SQL),
    (A.daily_active_learners, A.DAILY_ACTIVE_LEARNERS_SQL),
    (A.late_answers_by_day, A.LATE_ANSWERS_BY_DAY_SQL),
    (A.learner_retention, A.LEARNER_RETENTION_SQL),
    (A.question_item_analysis, A.QUESTION_ITEM_ANALYSIS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_report_matches_reference(spark, odd_dir, job, sql):
    got = spark_bag(job(spark, odd_dir))
    want = duckdb_bag(sql, odd_dir, ["answer_lines"])
    assert got == want, diff(got, want)


def test_learner_estimates_within_bounds(spark, odd_dir):
    est = {(r.paperviewid, r.dt, r.dn): (r.answers, r.learners)
           for r in A.approx_distinct_learners_per_paper(spark, odd_dir).collect()}
    exact = {(r.paperviewid, r.dt, r.dn): (r.n, r.u) for r in answer_rows(spark, odd_dir)
             .groupBy("paperviewid", "dt", "dn").agg(F.count("*").alias("n"), F.count_distinct("userid").alias("u"))
             .collect()}
    assert est.keys() == exact.keys()
    for k, (n, u) in exact.items():
        assert est[k][0] == n
        if u <= 100:
            assert est[k][1] == u
        else:
            assert abs(est[k][1] - u) <= 0.1 * u


def test_score_quantiles_are_group_values_near_rank(spark, odd_dir):
    rows = A.approx_score_quantiles_per_paper(spark, odd_dir).collect()
    scores = {}
    for r in answer_rows(spark, odd_dir).where("score IS NOT NULL").select("paperviewid", "dn", "score").collect():
        scores.setdefault((r.paperviewid, r.dn), []).append(r.score)
    assert len(rows) == len(scores)
    for r in rows:
        vals = sorted(scores[(r.paperviewid, r.dn)])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, "quantile is not a value of the group"
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_compaction_bounds_files_and_keeps_rows(spark, small_dir):
    import glob
    import os
    out = A.compact_day_partitions(spark, small_dir, files_per_partition=2)
    assert spark_bag(out) == spark_bag(answer_rows(spark, small_dir))
    root = out.inputFiles()[0].split("/dt=")[0].replace("file://", "").replace("file:", "")
    for part in glob.glob(os.path.join(root, "dt=*", "dn=*")):
        assert len(glob.glob(os.path.join(part, "*.parquet"))) <= 2


def test_compression_round_trip(spark, small_dir):
    out = A.compress_tables(spark, small_dir, "gzip")
    assert spark_bag(out) == spark_bag(answer_rows(spark, small_dir))
    assert all(f.endswith(".gz.parquet") for f in out.inputFiles())


def test_quarantine_counts_every_bad_row(spark, odd_dir):
    got = {(r.source, r.value): r.occurrences for r in A.quarantine_bad_lines(spark, odd_dir).collect()}
    want = duckdb_bag("""
        SELECT source, value, count(*) FROM (
          SELECT log_name AS source, value FROM quiz_lines UNION ALL
          SELECT 'answer', value FROM answer_lines UNION ALL SELECT 'course', value FROM course_lines UNION ALL
          SELECT 'cart', value FROM cart_lines UNION ALL SELECT 'payment', value FROM payment_lines)
        WHERE coalesce(try(json_type(value)), '') <> 'OBJECT' GROUP BY source, value""",
                      odd_dir, ["quiz_lines", "answer_lines", "course_lines", "cart_lines", "payment_lines"])
    assert {(s, v): n for (s, v, n) in want} == got
