"""Physical plans: no Python per row, filters and day pruning reach the scans."""

from __future__ import annotations

import pytest

from edulake.plans import answers as A
from edulake.plans import members as M
from edulake.plans import quiz as Q
from edulake.plans import sales as Sa
from edulake.sources.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s, d: Q.bank_rows(s, d, "question"),
    lambda s, d: Q.answer_rows(s, d),
    lambda s, d: Sa.sales_detail_rows(Sa.sale_course_rows(s, d), Sa.cart_rows(s, d), Sa.course_pay_rows(s, d)),
    lambda s, d: M.member_wide_rows(*M._wide_inputs(s, d), day="20260315"),
    lambda s, d: A.daily_active_rows(Q.answer_rows(s, d)),
])
def test_no_python_evaluation(spark, small_dir, build):
    plan = _plan(build(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_each_line_is_parsed_once(spark, small_dir):
    assert _plan(Q.answer_rows(spark, small_dir)).count("from_json") == 1


def test_log_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(Q.bank_rows(spark, small_dir, "chapter"))
    assert "PushedFilters: [IsNotNull(log_name), EqualTo(log_name,chapter)]" in plan


def test_day_read_prunes_partitions(spark, small_dir, fresh_dir):
    wh = Warehouse(spark, fresh_dir)
    wh.write(Q.answer_rows(spark, small_dir), "clean/answer")
    day = wh.read_day("clean/answer", "20260305").select("userid", "score")
    plan = _plan(day)
    assert "PartitionFilters: [isnotnull(dt" in plan and "(dt#" in plan
    assert day.columns == ["userid", "score"]
