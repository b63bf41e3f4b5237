"""Form bodies as parallel arrays of decoded names and raw values, all on the JVM side.

The body is split once per row; names are decoded inside one ``transform``,
values are only cut out there. Field lookups use the built-in,
code-generated ``array_position`` and ``array_remove``, and only the values a
job reads are percent-decoded. An empty pair gives the name '' and matches no
field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rota.functions.text import percent_decode


def _parts(body: Column) -> Column:
    return F.split(F.coalesce(body, F.lit("")), "&")


def _name(part: Column) -> Column:
    return percent_decode(F.when(F.instr(part, "=") > 0, F.substring_index(part, "=", 1)).otherwise(part), True)


def form_names(body: Column) -> Column:
    """Decoded field names of an URL-encoded body, in order ('+' is a space)."""
    return F.transform(_parts(body), _name)


def sent_names(body: Column) -> Column:
    """:func:`form_names` without the empty pieces of the body."""
    return F.transform(F.filter(_parts(body), lambda part: part != ""), _name)


def form_values(body: Column) -> Column:
    """Raw (still encoded) field values, aligned with :func:`form_names`; no '=' gives ''."""
    def value(p: Column) -> Column:
        eq = F.instr(p, "=")
        return F.when(eq > 0, F.substr(p, eq + 1)).otherwise(F.lit(""))
    return F.transform(_parts(body), value)


def field_count(names: Column, name: str) -> Column:
    return F.size(names) - F.size(F.array_remove(names, F.lit(name)))


def field_value(names: Column, values: Column, name: str) -> Column:
    """Decoded value of field ``name`` when it occurs exactly once, else null."""
    at = F.array_position(names, F.lit(name))
    raw = F.try_element_at(values, at.cast("int"))
    return F.when(field_count(names, name) == 1, percent_decode(raw, True))
