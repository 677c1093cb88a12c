"""Vector lines of the training and scoring streams.

Training lines are dense ``[a,b,...]`` or sparse ``(n,[i,...],[v,...])`` vectors.
Scoring lines are labeled points: ``(label,[dense])``, ``(label,(n,[i],[v]))`` or the
older ``label,a b c``.  Anything else is unreadable and parses to null.  The
expressions are plain projections, so they work on batch and streaming frames
alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.numbers import DECIMAL_PATTERN

_MAX = "1.7976931348623157E308"


# SQL string literals take one backslash of each pair away.
_DECIMAL_SQL = DECIMAL_PATTERN.replace("\\", "\\\\")


def _finite_sql(t: str) -> str:
    return (f"CASE WHEN {t} RLIKE '{_DECIMAL_SQL}' AND abs(try_cast({t} AS DOUBLE)) <= {_MAX} "
            f"THEN try_cast({t} AS DOUBLE) END")


# For use within longer patterns: one match tells whether a whole list holds only numbers.
_NUMBER = _DECIMAL_SQL.removeprefix("^").removesuffix("$")


def _doubles_sql(text: str, sep: str) -> str:
    """The numbers of a list as doubles, null if one overflows; ``text`` stands here once, so it is read once."""
    return (f"get(filter(array(try_cast(split({text}, '{sep}', -1) AS ARRAY<DOUBLE>)), "
            f"a -> array_max(a) <= {_MAX} AND array_min(a) >= -{_MAX}), 0)")


def dense_sql(body: str, dim: int) -> str:
    """``[a, b, ...]`` with exactly ``dim`` finite values, else null."""
    return (f"CASE WHEN {body} RLIKE '^\\\\[ *{_NUMBER} *(, *{_NUMBER} *){{{dim - 1}}}\\\\]$' "
            f"THEN {_doubles_sql(f"substring_index(substring({body}, 2), ']', 1)", ',')} END")


_SPARSE = "^\\\\(\\\\s*([0-9]+)\\\\s*,\\\\s*\\\\[([^\\\\]]*)\\\\]\\\\s*,\\\\s*\\\\[([^\\\\]]*)\\\\]\\\\s*\\\\)$"


def sparse_sql(body: str, dim: int) -> str:
    """``(n,[indices],[values])`` of size ``dim`` as a dense array (zeros elsewhere), else null."""
    size, idx_text, val_text = (f"regexp_extract({body}, '{_SPARSE}', {i})" for i in (1, 2, 3))
    idx = (f"CASE WHEN trim({idx_text}) = '' THEN CAST(array() AS ARRAY<INT>) "
           f"WHEN {idx_text} RLIKE '^ *[0-9]+ *(, *[0-9]+ *)*$' THEN try_cast(split({idx_text}, ',', -1) AS ARRAY<INT>) END")
    vals = (f"CASE WHEN trim({val_text}) = '' THEN CAST(array() AS ARRAY<DOUBLE>) "
            f"WHEN {val_text} RLIKE '^ *{_NUMBER} *(, *{_NUMBER} *)*$' THEN {_doubles_sql(val_text, ',')} END")
    ok = f"size(s.i) = size(s.v) AND size(array_distinct(s.i)) = size(s.i) AND NOT exists(s.i, i -> i IS NULL OR i >= {dim})"
    dense = f"transform(sequence(0, {dim - 1}), p -> coalesce(get(s.v, CAST(array_position(s.i, p) AS INT) - 1), CAST(0 AS DOUBLE)))"
    return (f"CASE WHEN {body} RLIKE '{_SPARSE}' AND try_cast({size} AS INT) = {dim} "
            f"THEN get(transform(array(named_struct('i', {idx}, 'v', {vals})), s -> CASE WHEN {ok} THEN {dense} END), 0) END")


def vector_sql(body: str, dim: int) -> str:
    return f"coalesce({dense_sql(body, dim)}, {sparse_sql(body, dim)})"


def training_vector(line: str = "line", dim: int = 5) -> Column:
    """The training line as ``array<double>`` of length ``dim``; null when unreadable."""
    return F.expr(vector_sql(f"trim({line})", dim))


_LABELED = "^\\\\(([^,]*),(.*)\\\\)$"
_OLD = "^([^,]*),(.*)$"


def labeled_point(line: str = "line", dim: int = 5) -> Column:
    """``struct<label double, features array<double>>`` of a scoring line; null when unreadable."""
    body = f"trim({line})"
    new_label = _finite_sql(f"trim(regexp_extract({body}, '{_LABELED}', 1))")
    new_vec = vector_sql(f"trim(regexp_extract({body}, '{_LABELED}', 2))", dim)
    old_label = _finite_sql(f"trim(regexp_extract({body}, '{_OLD}', 1))")
    old_vals = f"regexp_replace(trim(regexp_extract({body}, '{_OLD}', 2)), '[ \\\\t]+', ' ')"
    old_vec = f"CASE WHEN {old_vals} RLIKE '^{_NUMBER}( {_NUMBER}){{{dim - 1}}}$' THEN {_doubles_sql(old_vals, ' ')} END"
    whole = lambda label, vec: (f"get(filter(array(named_struct('label', {label}, 'features', {vec})), "
                                "p -> p.label IS NOT NULL AND p.features IS NOT NULL), 0)")
    sql = (f"CASE WHEN {body} RLIKE '{_LABELED}' THEN {whole(new_label, new_vec)} "
           f"WHEN {body} RLIKE '{_OLD}' AND NOT startswith({body}, '(') THEN {whole(old_label, old_vec)} END")
    return F.expr(sql)


def hour_index(ts: Column) -> Column:
    """Whole hours since 1970-01-01 UTC, independent of the session time zone."""
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)).cast("long")
