"""Generic relational building blocks used by the channel cleaners and marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import BROADCAST_MAX_ROWS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exclude_status(df: DataFrame, col: str, values) -> DataFrame:
    """Drop rows whose status is in ``values``; a NULL status is dropped too."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def default_blank(c, default: str) -> Column:
    """NULL or empty text becomes ``default``; other text is kept as is."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def folded(c) -> Column:
    """Text as people compare it: without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``dim`` holds at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return dim.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(dim: DataFrame, small: bool | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only when its size is checked to be bounded.

    ``small`` carries an earlier :func:`fits_broadcast` result for a table
    derived from an already checked one.  A larger side is left to a
    shuffled join, where adaptive execution can still split skewed keys.
    """
    if small is None:
        small = fits_broadcast(dim, max_rows)
    return F.broadcast(dim) if small else dim


def ordered(df: DataFrame, keys, n: int | None = None) -> DataFrame:
    """Ascending sort on ``keys`` for display, optionally only the first ``n`` rows (a top-n)."""
    out = df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])
    return out.limit(n) if n is not None else out


def union_all(dfs) -> DataFrame:
    """Union by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def best_row(order, columns) -> Column:
    """Aggregate expression: the row (as a struct) that sorts first under ``order``.

    ``order`` is a list of ``(sql_expression, descending)`` pairs with NULLs
    last (a plain column name is an expression); then every payload column
    breaks remaining ties, ascending with NULLs last, so the survivor is fully
    determined by the data, never by partitioning or arrival order.  Each
    key contributes ``isnull(key)`` before its value, so NULLs sort last;
    descending keys must be numeric and are negated.  The payload columns
    are stored once, as those tie-break fields.  Being a ``min``, it is
    combined map-side before a shuffle and kept as ordinary aggregation state
    by a streaming query.
    """
    fields = []
    for i, (expr, desc) in enumerate(order):
        value = f"-({expr})" if desc else f"({expr})"
        fields += [f"'_k{i}_null', isnull({expr})", f"'_k{i}', {value}"]
    for c in columns:
        fields += [f"'{c}__null', isnull({_quoted(c)})", f"'{c}', {_quoted(c)}"]
    return F.expr(f"min(named_struct({', '.join(fields)}))")


def unpack_best(df: DataFrame, keys, columns, best: str = "_best") -> DataFrame:
    """Flatten the struct produced by :func:`best_row` back into columns."""
    extra = [c for c in df.columns if c not in keys and c != best]
    return df.selectExpr(*[_quoted(k) for k in keys],
                         *[f"{_quoted(best)}.{_quoted(c)} as {_quoted(c)}" for c in columns],
                         *[_quoted(c) for c in extra])


def keep_first(df: DataFrame, keys, order, columns=None, extra_aggs=()) -> DataFrame:
    """One row per ``keys``: the row that sorts first under ``order`` (see :func:`best_row`).

    An aggregate rather than a window, so a key holding a large share of the
    rows never reaches one task whole.
    """
    keys = list(keys)
    columns = list(columns or [c for c in df.columns if c not in keys])
    best = df.groupBy(*keys).agg(best_row(order, columns).alias("_best"), *extra_aggs)
    return unpack_best(best, keys, columns)
