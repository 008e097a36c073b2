"""Edge cases of the typed extractors, the JSON validity check and the small column functions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from edulake import schemas as S
from edulake.functions import columns as C
from edulake.sources.jsonlines import is_json_object, parse_log


def _one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_json_object_check(spark):
    values = ['{"a":1}', "{}", '[{"a":1}]', "null", "5", "", "   ", '{"a":1', '{"a":1} trailing',
              '{"a":1}{"b":2}', "{'a':1}", '{"a":1},{"b":2}', '{"a":1}]', ' {"a":2}\n', '{"a":NaN}',
              "<html><body>502 Bad Gateway</body></html>", "not json at all", '"text"']
    got = _one_col(spark, values, is_json_object)
    kept = [v for v, ok in zip(values, got) if ok]
    assert kept == ['{"a":1}', "{}", ' {"a":2}\n']


def test_int_rule_quiz(spark):
    spec = S.LogSpec("t", "t", (S.Col("x", S.INT), S.Col("dt"), S.Col("dn")), missing_int=0)
    lines = ['{"x":7}', '{"x":"7"}', "{}", '{"x":"x"}', '{"x":null}', '{"x":7.0}', '{"x":"-3"}',
             '{"x":"+4"}', '{"x":99999999999}', '{"x":" 5"}']
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    assert [r.x for r in parse_log(df, spec).collect()] == [7, 7, 0, None, 0, None, -3, 4, None, None]


def test_int_rule_sales_keeps_missing_null(spark):
    spec = S.LogSpec("t", "t", (S.Col("x", S.INT),), missing_int=None)
    df = spark.createDataFrame([("{}",), ('{"x":"12"}',)], "value string")
    assert [r.x for r in parse_log(df, spec).collect()] == [None, 12]


def test_score_rounds_half_away_from_zero(spark):
    got = _one_col(spark, ["2.25", "2.24", "-2.25", "60.05", "1e2", "n/a", "", None, "100.04"],
                   lambda c: C.decimal_half_up(c, 10, 1))
    assert got == [Decimal("2.3"), Decimal("2.2"), Decimal("-2.3"), Decimal("60.1"), Decimal("100.0"),
                   None, None, None, Decimal("100.0")]


def test_score_from_json_numbers(spark):
    spec = S.LogSpec("t", "t", (S.Col("score", S.SCORE), S.Col("splitscore", S.SCORE)))
    df = spark.createDataFrame([('{"score":2.25,"splitscore":0.54}',), ('{"score":"82.35"}',),
                                ('{"score":60.05}',)], "value string")
    rows = [(r.score, r.splitscore) for r in parse_log(df, spec).collect()]
    assert rows == [(Decimal("2.3"), Decimal("0.5")), (Decimal("82.4"), None), (Decimal("60.1"), None)]


def test_money_too_large_is_null(spark):
    got = _one_col(spark, ["25.12505", "1000000", "abc"], lambda c: C.decimal_half_up(c, 10, 4))
    assert got == [Decimal("25.1251"), None, None]


def test_misspelt_keys(spark):
    spec = S.QUIZ_LOGS["course"]
    df = spark.createDataFrame([('{"courseid":1,"sequnece":"a"}',), ('{"courseid":2,"sequnece":"a","sequence":"b"}',)],
                               "value string")
    assert [r.sequence for r in parse_log(df, spec).collect()] == ["a", "b"]
    pay = spark.createDataFrame([('{"orderid":"9","createitme":"2026-03-02 10:00:00"}',),
                                 ('{"orderid":"8","createtime":"2026-03-02 11:00:00","createitme":"x"}',),
                                 ('{"orderid":"7","createtime":"2026-03-02 25:00:00"}',)], "value string")
    times = [r.createtime for r in parse_log(pay, S.COURSE_PAY).collect()]
    assert [t.hour if t else None for t in times] == [10, 11, None]


def test_chapter_keeps_both_status_columns(spark):
    df = spark.createDataFrame([('{"chapterid":1,"showstatus":"s","status":"t"}',)], "value string")
    r = parse_log(df, S.QUIZ_LOGS["chapter"]).first()
    assert (r.showstatus, r.status) == ("s", "t")


def test_text_kept_unchanged(spark):
    spec = S.LogSpec("t", "t", (S.Col("name"),))
    df = spark.createDataFrame([('{"name":" Ünïcode 中文 "}',), ('{"name":12}',)], "value string")
    assert [r.name for r in parse_log(df, spec).collect()] == [" Ünïcode 中文 ", "12"]


def test_split_fields_drops_trailing_tabs(spark):
    got = _one_col(spark, ["1\t2\tx", "1\t2\t", "1\t2\tx\t", "1\t\tx"], lambda c: F.size(C.split_fields(c)))
    assert got == [3, 2, 3, 3]


def test_channel_label(spark):
    assert _one_col(spark, ["1", "2", "3", "", None], C.channel_label) == ["PC", "APP", "Other", "Other", "Other"]


def test_score_band_edges(spark):
    got = _one_col(spark, ["0", "20", "20.1", "60", "100", "100.1", "-1", None],
                   lambda c: C.score_band(c.cast("decimal(10,1)")))
    assert got == ["0-20", "0-20", "20-40", "40-60", "80-100", None, None, None]


def test_ratio_tenths_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 4), (29, 200), (0, 0), (3, 3), (1, 20)], "p long, w long")
    got = [r[0] for r in df.select(C.ratio_tenths("p", "w")).collect()]
    assert got == [Decimal("0.3"), Decimal("0.1"), None, Decimal("1.0"), Decimal("0.1")]


def test_sorted_id_list_is_numeric(spark):
    df = spark.createDataFrame([(10,), (2,), (2,)], "u long")
    assert df.agg(C.sorted_id_list(F.collect_set("u"))).first()[0] == "2,10"


def test_merge_id_text(spark):
    df = spark.createDataFrame([("1,2", [2, 3]), (None, [5]), ("", [7, 1]), ("10,2", None)],
                               "stored string, new array<bigint>")
    got = [r[0] for r in df.select(C.merge_id_text("stored", "new")).collect()]
    assert got == ["1,2,3", "5", "1,7", "2,10"]


def test_text_log_and_preview(spark, tmp_path):
    from edulake.operators.dedup import preview
    from edulake.sources.tables import text_log
    path = tmp_path / "log.txt"
    # Made-up raw log lines for the test.
    path.write_text('{"a":1}\nnot json\n{"a":2}\n')
    lines = text_log(spark, str(path), 2)
    assert sorted(r.value for r in lines.collect()) == sorted(['{"a":1}', '{"a":2}', "not json"])
    assert [r.value for r in preview(lines, ["value"], 2).collect()] == ["not json", '{"a":1}']
