"""The loader against a plain-Python statement of its rules, on generated lines."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from edulake import schemas as S
from edulake.sources.jsonlines import parse_log

SPEC = S.LogSpec("gen", "gen", (S.Col("n", S.INT), S.Col("t"), S.Col("s", S.SCORE),
                                S.Col("seq", S.TEXT, ("sequence", "sequnece")), S.Col("dt"), S.Col("dn")),
                 missing_int=0)

values = st.one_of(
    st.none(),
    st.integers(min_value=-3_000_000_000, max_value=3_000_000_000),
    st.decimals(min_value=-1000, max_value=1000, places=2, allow_nan=False, allow_infinity=False).map(float),
    st.text(alphabet="0123456789+-.eEx ", max_size=6),
    st.text(max_size=8),
)
keys = st.sampled_from(["n", "t", "s", "sequence", "sequnece", "dt", "dn", "other"])
objects = st.dictionaries(keys, values, max_size=7)
junk = st.sampled_from(["", "   ", "null", "5", "[1]", '{"n":1', "text", '{"n":1} x', "{'n':1}"])
lines = st.lists(st.one_of(objects.map(lambda d: json.dumps(d, ensure_ascii=False)), junk), min_size=50,
                 max_size=120)


def _int(v):
    if v is None:
        return 0
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**31 <= v < 2**31 else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        i = int(v)
        return i if -2**31 <= i < 2**31 else None
    return None


def _text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        return str(v)
    return None


def _score(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        text = repr(v)
    elif isinstance(v, str) and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
        text = v
    else:
        return None
    try:
        d = Decimal(text).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal("1e9") else None


def _expected(line):
    try:
        obj = json.loads(line, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    if any(isinstance(obj.get(k), float) for k in ("t", "sequence", "sequnece", "dt", "dn")):
        return "skip"
    seq = obj.get("sequence") if obj.get("sequence") is not None else obj.get("sequnece")
    return (_int(obj.get("n")), _text(obj.get("t")), _score(obj.get("s")), _text(seq), _text(obj.get("dt")),
            _text(obj.get("dn")))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(lines)
def test_loader_follows_its_rules(spark, generated):
    # A float in a text field renders differently in Python and the JVM; such lines are left out.
    kept = [line for line in generated if _expected(line) != "skip"]
    expected = [e for e in map(_expected, kept) if e is not None]
    assert len(expected) > 10
    df = spark.createDataFrame([(v,) for v in kept], "value string")
    got = [tuple(r) for r in parse_log(df, SPEC).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
