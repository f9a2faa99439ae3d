"""Header-line parsing as Spark higher-order functions.

Header lines arrive as ``array<string>`` in file order.  ``parse_lines`` folds
them into ``array<struct<name, value>>``: a ``Name: value`` line splits at its
first colon, a line starting with space or tab continues the previous value
(joined with one space), values are trimmed.  Any other line marks the record
as having a bad header line; lenient readers ignore such lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS_TYPE = "array<struct<name:string,value:string>>"
GROUPS_TYPE = "array<struct<key:string,lkey:string,vals:array<string>>>"

# Characters removed from both ends of names and values.
WHITESPACE = " \t\r\n\x0b\x0c"


def trim_ws(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITESPACE))


def parse_lines(lines: Column) -> Column:
    """Fold header lines into ``struct<fields: array<struct<name,value>>, bad: boolean>``."""

    def step(acc, line):
        fields = acc["fields"]
        n = F.size(fields)
        continuation = line.startswith(" ") | line.startswith("\t")
        colon = F.instr(line, ":")
        name = trim_ws(F.substring_index(line, ":", 1))
        value = trim_ws(F.substr(line, colon + 1))
        extended = F.transform(
            fields,
            lambda f, i: F.when(
                i == n - 1,
                F.struct(
                    f["name"].alias("name"),
                    trim_ws(F.concat_ws(" ", f["value"], trim_ws(line))).alias("value"),
                ),
            ).otherwise(f),
        )
        appended = F.array_append(fields, F.struct(name.alias("name"), value.alias("value")))
        return (
            F.when(continuation & (n > 0), F.struct(extended.alias("fields"), acc["bad"].alias("bad")))
            .when(~continuation & (colon > 0) & (name != ""),
                  F.struct(appended.alias("fields"), acc["bad"].alias("bad")))
            .otherwise(F.struct(fields.alias("fields"), F.lit(True).alias("bad")))
        )

    init = F.struct(F.array().cast(FIELDS_TYPE).alias("fields"), F.lit(False).alias("bad"))
    return F.aggregate(F.coalesce(lines, F.array().cast("array<string>")), init, step)


def first_value(fields: Column, name: str) -> Column:
    """First value of a header, matching its name in any case; null when absent."""
    lname = name.lower()
    return F.get(F.filter(fields, lambda f: F.lower(f["name"]) == F.lit(lname)), 0)["value"]


def all_values(fields: Column, name: str) -> Column:
    """Every value of a header (any name case), in file order."""
    lname = name.lower()
    return F.transform(F.filter(fields, lambda f: F.lower(f["name"]) == F.lit(lname)), lambda f: f["value"])


def has_header(fields: Column, name: str) -> Column:
    lname = name.lower()
    return F.exists(fields, lambda f: F.lower(f["name"]) == F.lit(lname))


def group_fields(fields: Column, lower_keys: bool = False) -> Column:
    """Group fields case-insensitively into ``map<string, array<string>>``.

    The key is the first spelling seen (or its lower-case form), the list holds
    every value of that name in file order.  Keys never collide because the
    grouping itself is case-insensitive.
    """

    def step(acc, f):
        lk = F.lower(f["name"])
        grown = F.transform(
            acc,
            lambda a: F.when(
                a["lkey"] == lk,
                F.struct(a["key"].alias("key"), a["lkey"].alias("lkey"),
                         F.array_append(a["vals"], f["value"]).alias("vals")),
            ).otherwise(a),
        )
        added = F.array_append(
            acc, F.struct(f["name"].alias("key"), lk.alias("lkey"), F.array(f["value"]).alias("vals")))
        return F.when(F.exists(acc, lambda a: a["lkey"] == lk), grown).otherwise(added)

    groups = F.aggregate(fields, F.array().cast(GROUPS_TYPE), step)
    key = (lambda a: a["lkey"]) if lower_keys else (lambda a: a["key"])
    return F.map_from_entries(F.transform(groups, lambda a: F.struct(key(a).alias("key"), a["vals"].alias("value"))))


def lower_keys(headers: Column) -> Column:
    """Lower-case the keys of a header map, merging names equal ignoring case."""
    entries = F.map_entries(headers)
    flat = F.flatten(F.transform(entries, lambda e: F.transform(
        e["value"], lambda v: F.struct(e["key"].alias("name"), v.alias("value")))))
    return F.when(headers.isNotNull(), group_fields(flat, lower_keys=True))


def strip_brackets(c: Column) -> Column:
    """Remove one enclosing pair of angle brackets."""
    return F.regexp_replace(c, r"(?s)^<(.*)>$", "$1")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a function of one Column)."""
    return F.get(F.transform(F.array(value), body), 0)


def map_values_ci(headers: Column, name: str) -> Column:
    """Values of a grouped header map under ``name`` in any case; null when absent."""
    lname = name.lower()
    return F.get(F.map_values(F.map_filter(headers, lambda k, v: F.lower(k) == F.lit(lname))), 0)


def map_first_ci(headers: Column, name: str) -> Column:
    """First value of a grouped header map under ``name`` in any case; null when absent."""
    return F.get(map_values_ci(headers, name), 0)
