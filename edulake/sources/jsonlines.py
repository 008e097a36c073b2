"""Raw JSON-lines logs to typed rows.

A line is kept only when it is exactly one JSON object.  Junk (blank lines,
``null``, numbers, arrays, plain text, HTML, cut-off objects, trailing text
after the object) is dropped here; `is_json_object` tells them apart.

One `from_json` pass reads every field a log needs as text; typed columns
are then plain Spark expressions (`edulake.functions.columns`), so the whole
load stays in one code-generated stage and no Python runs per row.

Exact values: the JSON reader would render numbers anew (``1.50`` as ``1.5``)
and give ``true`` and nested objects as text.  Every string and number of a line
is therefore quoted and marked before it is parsed: a number keeps its written
form, and a value without the mark is neither a string nor a number.

Validity check: the line and a closing marker object are parsed as an array of
objects.  Exactly one non-null element before the marker means one object and
nothing but whitespace around it (a second object, a comma list, a bracket or
trailing words make the array unparsable, longer or lose the marker); the last non-blank character must be the
object's closing brace.  Single quotes and NaN literals are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edulake import schemas as S
from edulake.functions import columns as C

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_ENDS_WITH_BRACE = r"\}[ \t\n\r]*\z"
# A string or number with what lies before it; a number must end its value.  Possessive, so linear in the line.
_MARK = "~"
_SCALAR = (r'(?s)\G([^"0-9-]*+)(?:"((?:[^"\\]++|\\.)*+)"'
           r'|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)(?=[ \t\n\r]*+[,}\]]))')
# The field of the object that is appended to every line: it is read only if nothing ends the array before it.
_END = "__edulake_end__"


def _marked(value: Column) -> Column:
    """The line with a marked text in place of each string and number, names included."""
    return F.regexp_replace(value, _SCALAR, f'$1"{_MARK}$2$3"')


def field(obj: str, key: str) -> Column:
    """A parsed object's field as read: marked text, other text if it is no string or number, null if absent or null."""
    return F.col(obj).getField(_MARK + key)


def text(raw: Column) -> Column:
    """The string or number of a field as written, else null."""
    return F.when(raw.startswith(_MARK), F.substr(raw, F.lit(2)))


def _object_array(value: Column, keys: list[str]) -> Column:
    schema = T.ArrayType(T.StructType([T.StructField(k, T.StringType()) for k in [*keys, _END]]))
    return F.from_json(F.concat(F.lit("["), value, F.lit(f',{{"{_END}":"1"}}]')), schema, JSON_OPTIONS)


def _is_single_object(arr: Column, value: Column) -> Column:
    return F.coalesce(
        (F.size(arr) == 2) & F.get(arr, 0).isNotNull() & F.get(arr, 1).getField(_END).isNotNull() & value.rlike(_ENDS_WITH_BRACE),
        F.lit(False),
    )


def is_json_object(value: Column | str) -> Column:
    """True when the text is exactly one JSON object."""
    v = F.col(value) if isinstance(value, str) else value
    # A single placeholder field keeps the parser from copying any values.
    arr = _object_array(v, ["__edulake_probe__"])
    return _is_single_object(arr, v)


def _typed(raw: Column, col: S.Col, missing_int: int | None) -> Column:
    value = text(raw)
    if col.kind in (S.INT, S.BIGINT):
        number = C.int_from_text(value, S.SQL_TYPES[col.kind])
        return number if missing_int is None else F.when(raw.isNull(), F.lit(missing_int)).otherwise(number)
    if col.kind == S.SCORE:
        return C.decimal_half_up(value, 10, 1)
    if col.kind == S.MONEY:
        return C.decimal_half_up(value, 10, 4)
    if col.kind == S.TIME:
        return C.utc_timestamp(value)
    return value


def spec_keys(*specs: S.LogSpec) -> list[str]:
    """JSON keys the given logs read, in first-seen order."""
    keys: list[str] = []
    for spec in specs:
        for c in spec.columns:
            for k in c.json_keys:
                if k not in keys:
                    keys.append(k)
    return keys


def parse_objects(lines: DataFrame, keys: list[str], value_col: str = "value",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """The lines that are exactly one JSON object, with their fields in ``__obj``; see `field`.

    The parsed array leaves a one-row generator, so the validity filter
    cannot be inlined back into the scan: each line is parsed once.
    """
    arr = _object_array(_marked(F.col(value_col)), [_MARK + k for k in keys])
    return (lines.select(*[F.col(k) for k in keep], F.col(value_col).alias("__line"),
                         F.inline(F.array(F.struct(arr.alias("__arr")))))
                 .where(_is_single_object(F.col("__arr"), F.col("__line")))
                 .select(*[F.col(k) for k in keep], F.get(F.col("__arr"), 0).alias("__obj")))


def typed_columns(spec: S.LogSpec, obj: str = "__obj", only: tuple[str, ...] | None = None) -> list[Column]:
    """The clean table's columns, or those named in ``only``, typed from the text fields of a parsed object."""
    cols = []
    for c in spec.columns:
        if only is not None and c.name not in only:
            continue
        raws = [field(obj, k) for k in c.json_keys]
        raw = raws[0] if len(raws) == 1 else F.coalesce(*raws)
        cols.append(_typed(raw, c, spec.missing_int).cast(S.SQL_TYPES[c.kind]).alias(c.name))
    return cols


def parse_log(lines: DataFrame, spec: S.LogSpec, value_col: str = "value",
              keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of a log: one per line that is exactly one JSON object.

    ``keep`` names input columns to carry along (for example the raw line,
    to break ties between versions of a record).
    """
    staged = parse_objects(lines, spec_keys(spec), value_col, keep)
    return staged.select(*[F.col(k) for k in keep], *typed_columns(spec))


# --- reference SQL ----------------------------------------------------------------
# DuckDB SQL that states, independently of Spark, which rows and values a
# load returns; tests compare each load with it.

_DUCK_NUMBER = "('UBIGINT', 'BIGINT', 'DOUBLE')"
_DUCK_TYPES = {S.INT: "INTEGER", S.BIGINT: "BIGINT", S.SCORE: "DECIMAL(10,1)", S.MONEY: "DECIMAL(10,4)"}


def _duck_field(kind: str, key: str, missing_int: int | None) -> str:
    t = f"json_type(v, '$.\"{key}\"')"
    s = f"json_extract_string(v, '$.\"{key}\"')"
    if kind in (S.INT, S.BIGINT):
        fill = "NULL" if missing_int is None else str(missing_int)
        return (f"CASE WHEN coalesce({t}, 'NULL') = 'NULL' THEN {fill} "
                f"WHEN {t} IN ('UBIGINT', 'BIGINT') OR ({t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?[0-9]+')) "
                f"THEN TRY_CAST({s} AS {_DUCK_TYPES[kind]}) END")
    if kind in (S.SCORE, S.MONEY):
        return (f"CASE WHEN {t} IN {_DUCK_NUMBER} OR ({t} = 'VARCHAR' AND regexp_full_match({s}, "
                f"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) THEN TRY_CAST({s} AS {_DUCK_TYPES[kind]}) END")
    if kind == S.TIME:
        return (f"CASE WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
                f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({s}, '%Y-%m-%d %H:%M:%S') END")
    return f"CASE WHEN {t} IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN {s} END"


def reference_load_sql(spec: S.LogSpec, source: str, where: str | None = None, keep_line: bool = False) -> str:
    """DuckDB SQL for the rows `parse_log` gives for ``spec`` from table ``source``.

    ``keep_line`` adds the raw line as a first column ``value``.
    """
    cols = ["v AS value"] if keep_line else []
    for c in spec.columns:
        keys = c.json_keys
        expr = _duck_field(c.kind, keys[-1], spec.missing_int)
        for k in reversed(keys[:-1]):
            present = f"coalesce(json_type(v, '$.\"{k}\"'), 'NULL') <> 'NULL'"
            expr = f"CASE WHEN {present} THEN {_duck_field(c.kind, k, spec.missing_int)} ELSE {expr} END"
        cols.append(f"{expr} AS {c.name}")
    cond = f" AND ({where})" if where else ""
    return (f"SELECT {', '.join(cols)} FROM (SELECT value AS v FROM {source} "
            f"WHERE try(json_type(value)) = 'OBJECT'{cond}) lines")
