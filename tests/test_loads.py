"""Every load against its DuckDB reference SQL, on the small tables and on the odd-rows copy."""

from __future__ import annotations

import pytest

from edulake.plans import quiz, sales
from edulake.functions import columns
from edulake.sources import jsonlines
from edulake.sources.warehouse import Warehouse
from helpers import diff, duckdb_bag, spark_bag

QUIZ_LOGS = list(quiz.QUIZ_LOAD_ORDER)


@pytest.mark.parametrize("log", QUIZ_LOGS + ["answer"])
def test_quiz_load_matches_reference(spark, odd_dir, log):
    got = spark_bag(quiz.bank_rows(spark, odd_dir, log) if log != "answer" else quiz.answer_rows(spark, odd_dir))
    want = duckdb_bag(quiz.CLEAN_TABLE_SQL[log], odd_dir, ["quiz_lines", "answer_lines"])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name,rows", [("sale_course", sales.sale_course_rows), ("course_pay", sales.course_pay_rows),
                                       ("cart", sales.cart_rows)])
def test_sales_load_matches_reference(spark, odd_dir, name, rows):
    got = spark_bag(rows(spark, odd_dir))
    want = duckdb_bag(sales.CLEAN_TABLE_SQL[name], odd_dir, ["course_lines", "payment_lines", "cart_lines"])
    assert got == want, diff(got, want)


def test_load_rerun_replaces_only_its_partitions(spark, small_dir, fresh_dir):
    wh = Warehouse(spark, fresh_dir)
    first = quiz.load_answer(spark, small_dir, wh).count()
    again = quiz.load_answer(spark, small_dir, wh).count()
    assert first == again
    # Another day's partition written by hand survives a rerun.
    extra = quiz.answer_rows(spark, small_dir).limit(1).selectExpr("*").drop("dt").selectExpr("*", "'19990101' AS dt")
    extra = extra.select(*quiz.answer_rows(spark, small_dir).columns)
    wh.write(extra, quiz.clean_table("answer"))
    after = quiz.load_answer(spark, small_dir, wh)
    # The load returns its own rows only; the table holds both.
    assert after.count() == first and after.where("dt = '19990101'").count() == 0
    assert wh.read(quiz.clean_table("answer")).count() == first + 1


def test_quiz_load_all_counts(spark, small_dir, fresh_dir):
    wh = Warehouse(spark, fresh_dir)
    counts = {r.table_name: r.rows for r in quiz.load_all(spark, small_dir, wh).collect()}
    assert len(counts) == 17
    assert "course_subject" in counts and "course_edusubject" not in counts
    for log in QUIZ_LOGS:
        assert counts[quiz.LOAD_NAMES[log]] == wh.read(quiz.clean_table(log)).count()
    again = {r.table_name: r.rows for r in quiz.load_all(spark, small_dir, wh).collect()}
    assert again == counts


def test_value_clauses(spark):
    """Lines made up for the test: brackets after an object, and digits followed by a line break."""
    lines = spark.createDataFrame([('{"n":17}][{"n":18}',), ('{"n":17}',), ('{"n":1},{"n":2}',), (' {"n":[{"a":1}]} \n',)], "value string")
    assert [r[0] for r in lines.select(jsonlines.is_json_object("value")).collect()] == [False, True, False, True]
    digits = spark.createDataFrame([("12\n",), ("12",)], "v string")
    assert [r[0] for r in digits.select(columns.int_from_text("v")).collect()] == [None, 12]
