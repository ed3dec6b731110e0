"""Text rendering of numbers, records and member lists, on JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def shortest_double(col: Column | str) -> Column:
    """The shortest decimal text that reads back to the same double.

    Tries 1 to 17 significant digits with Java's correctly rounded ``%g``
    formatting and keeps the first that round-trips; 17 digits always do.
    """
    v = _c(col).cast("double")
    candidates = [
        F.when(F.format_string(f"%.{p}g", v).cast("double") == v, F.format_string(f"%.{p}g", v))
        for p in range(1, 17)
    ]
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(*candidates, F.format_string("%.17g", v)))


def long_text(col: Column | str) -> Column:
    """A 64-bit integer as base-10 text, without padding or decimals."""
    return _c(col).cast("long").cast("string")


def render_members(members: Column | str, name_field: str = "area",
                   value_field: str = "coverage") -> Column:
    """``[name,value], [name,value]`` for an array of (name, value) structs."""
    return F.array_join(
        F.transform(_c(members), lambda m: F.concat(
            F.lit("["), m[name_field], F.lit(","), shortest_double(m[value_field]), F.lit("]"))),
        ", ")


def render_group(label: Column | str, members: Column | str, name_field: str = "area",
                 value_field: str = "coverage") -> Column:
    """``label:[[name,value], ...]``: one cluster or group as one text field."""
    return F.concat(_c(label).cast("string"), F.lit(":["),
                    render_members(members, name_field, value_field), F.lit("]"))
