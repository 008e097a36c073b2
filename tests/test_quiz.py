"""Quiz dimensions and paper reports against DuckDB reference SQL, and the report edge cases."""

from __future__ import annotations

from decimal import Decimal

import pytest

from edulake.plans import quiz as Q
from edulake.sources.warehouse import Warehouse
from helpers import diff, duckdb_bag, spark_bag

TABLES = ["quiz_lines", "answer_lines"]

CASES = [
    (Q.chapter_dimension, Q.CHAPTER_DIMENSION_SQL),
    (Q.course_dimension, Q.COURSE_DIMENSION_SQL),
    (Q.major_dimension, Q.MAJOR_DIMENSION_SQL),
    (Q.paper_dimension, Q.PAPER_DIMENSION_SQL),
    (Q.question_dimension, Q.QUESTION_DIMENSION_SQL),
    (Q.paper_pass_rate, Q.PAPER_PASS_RATE_SQL),
    (Q.paper_score_segments, Q.PAPER_SCORE_SEGMENTS_SQL),
    (Q.quiz_warehouse_day, Q.QUIZ_WAREHOUSE_DAY_SQL),
    (Q.answer_join_losses, Q.ANSWER_JOIN_LOSSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_quiz_job_matches_reference(spark, odd_dir, job, sql):
    got = spark_bag(job(spark, odd_dir))
    want = duckdb_bag(sql, odd_dir, TABLES)
    assert got == want, diff(got, want)


def _wide(spark, rows):
    return spark.createDataFrame(rows, "paperviewid int, paperviewname string, userid bigint, score decimal(10,1), "
                                       "dt string, dn string")


def test_pass_rate_edges(spark):
    rows = [(1, "p1", 1, Decimal(s), "d", "w") for s in ("0", "59", "60", "61")]
    rows += [(2, "p2", 1, Decimal("90"), "d", "w"), (3, "p3", 1, Decimal("-1"), "d", "w"),
             (3, "p3", 2, None, "d", "w")]
    got = {r.paperviewid: (r.unpass_count, r.pass_count, r.rate) for r in Q.pass_rate_rows(_wide(spark, rows)).collect()}
    assert got == {1: (3, 1, Decimal("0.3")), 2: (0, 1, Decimal("1.0")), 3: (0, 0, None)}


def test_score_segment_edges(spark):
    scores = ["0", "20", "20.1", "60", "100", "100.1", "-1"]
    rows = [(1, "p", 10 + i, Decimal(s), "d", "w") for i, s in enumerate(scores)] + [(1, "p", 2, None, "d", "w")]
    got = {r.score_segment: r.userids for r in Q.score_segment_rows(_wide(spark, rows)).collect()}
    assert got == {"0-20": "10,11", "20-40": "12", "40-60": "13", "80-100": "14", None: "2,15,16"}


def test_answers_join_only_the_links_of_their_own_question(spark, small_dir, fresh_dir):
    from edulake.sources.warehouse import Warehouse
    dims = Q.build_dimensions(spark, small_dir, Warehouse(spark, fresh_dir))
    answers = Q.answer_rows(spark, small_dir)
    wide = Q.answer_wide_rows(answers, dims)
    assert len(wide.columns) == 119
    links = dims["chapter"].select("chapterid", "dn", "pointid", "questionid")
    linked = wide.where("pointid IS NOT NULL")
    assert linked.count() > 0
    assert linked.join(links, ["chapterid", "dn", "pointid", "questionid"], "left_anti").count() == 0
    assert wide.where("pointid IS NULL").join(links, ["chapterid", "dn", "questionid"], "left_semi").count() == 0


def test_answers_without_a_link_of_their_question_stay(spark, small_dir, fresh_dir):
    from edulake.sources.warehouse import Warehouse
    dims = Q.build_dimensions(spark, small_dir, Warehouse(spark, fresh_dir))
    dims["chapter"] = dims["chapter"].selectExpr("* EXCEPT (questionid)", "-1 AS questionid")
    answers = Q.answer_rows(spark, small_dir)
    want = answers.join(dims["chapter"].select("chapterid", "dn").distinct(), ["chapterid", "dn"])
    for name, key in (("course", "sitecourseid"), ("major", "majorid"), ("paper", "paperviewid"), ("question", "questionid")):
        want = want.join(dims[name].select(key, "dn"), [key, "dn"])
    wide = Q.answer_wide_rows(answers, dims)
    assert wide.count() == want.count() > 0
    assert wide.where("pointid IS NOT NULL OR chapterlistid IS NULL").count() == 0


def test_one_day_of_a_report_equals_that_day_of_the_full_report(spark, small_dir, fresh_dir):
    from edulake.sources.warehouse import Warehouse
    wh = Warehouse(spark, fresh_dir)
    day = Q.load_answer(spark, small_dir, wh).agg({"dt": "max"}).first()[0]
    full = spark_bag(Q.paper_pass_rate(spark, small_dir, wh).where(f"dt = '{day}'"))
    assert full and spark_bag(Q.paper_pass_rate(spark, small_dir, wh, day=day)) == full


def test_a_dimension_reads_only_its_own_logs(spark, small_dir):
    bank = Q.QuizBank(spark, small_dir, *Q.DIMENSIONS["major"][2])
    try:
        assert {r[0] for r in bank.parsed.select("log_name").distinct().collect()} == {"major", "website", "business"}
    finally:
        bank.close()


@pytest.mark.parametrize("per_question", [False, True])
def test_weighted_reports_equal_reports_over_the_wide_table(spark, odd_dir, fresh_dir, per_question):
    from edulake.sources.warehouse import Warehouse
    dims = Q.build_dimensions(spark, odd_dir, Warehouse(spark, fresh_dir))
    answers = Q.answer_rows(spark, odd_dir)
    wide = Q.answer_wide_rows(answers, dims, per_question)
    weighted = Q.weighted_report_input(answers, dims, per_question)
    assert spark_bag(Q.pass_rate_rows(weighted)) == spark_bag(Q.pass_rate_rows(wide))
    assert spark_bag(Q.score_segment_rows(weighted)) == spark_bag(Q.score_segment_rows(wide))
    assert weighted.agg({"w": "sum"}).first()[0] == wide.count()


@pytest.mark.parametrize("job", [Q.answer_wide, Q.quiz_warehouse_run, Q.quiz_warehouse_day])
def test_wide_rows_stay_where_their_answers_are_read(spark, small_dir, monkeypatch, job):
    moved, write = [], Warehouse.write

    def watched(self, df, table, **kwargs):
        if table == "wide/answer":
            plan = df._jdf.queryExecution().executedPlan().toString()
            moved.append(kwargs.get("rebalance", True) or "SortMergeJoin" in plan)
        return write(self, df, table, **kwargs)

    monkeypatch.setattr(Warehouse, "write", watched)
    job(spark, small_dir)
    assert moved == [False]


def test_dimensions_too_large_to_broadcast_give_the_same_wide_rows(spark, small_dir, fresh_dir, monkeypatch):
    wh = Warehouse(spark, fresh_dir)
    small = spark_bag(Q.answer_wide(spark, small_dir, wh))
    monkeypatch.setattr(Q, "checked_broadcast", lambda dim: None)
    assert spark_bag(Q.answer_wide(spark, small_dir, wh)) == small
