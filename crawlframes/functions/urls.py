"""URL handling as Spark expressions: components, hosts, SURT keys and RFC 3986 resolution.

URLs are split with the generic RFC 3986 pattern; a component that is absent
is null, an empty one is ''.  Nothing here throws on odd input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlframes.functions.headers import let

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
DEFAULT_PORTS = {"http": "80", "https": "443"}


def split_url(url: Column) -> Column:
    """``struct<scheme, authority, path, query, fragment>``; absent parts are null."""

    def parts(u: Column) -> Column:
        has_scheme = u.rlike(_SCHEME)
        scheme = F.when(has_scheme, F.regexp_extract(u, _SCHEME, 1))
        rest = F.when(has_scheme, F.regexp_replace(u, _SCHEME, "")).otherwise(u)
        return let(rest, lambda r: F.struct(
            scheme.alias("scheme"),
            F.when(r.startswith("//"), F.regexp_extract(r, r"^//([^/?#]*)", 1)).alias("authority"),
            F.regexp_extract(r, r"^(?://[^/?#]*)?([^?#]*)", 1).alias("path"),
            F.when(r.rlike(r"^[^#]*\?"), F.regexp_extract(r, r"^[^?#]*\?([^#]*)", 1)).alias("query"),
            F.when(r.contains("#"), F.regexp_extract(r, r"(?s)#(.*)$", 1)).alias("fragment"),
        ))

    return F.when(url.isNotNull(), let(url, parts))


def host_of_authority(authority: Column) -> Column:
    """Lower-cased host of an authority, without user info, port or trailing dot."""
    no_user = F.regexp_replace(authority, r"^.*@", "")
    host = F.when(no_user.startswith("["), F.regexp_extract(no_user, r"^(\[[^\]]*\])", 1)) \
        .otherwise(F.regexp_replace(no_user, r":[^:]*$", ""))
    return F.regexp_replace(F.lower(host), r"\.$", "")


def port_of_authority(authority: Column) -> Column:
    """Explicit port text of an authority, or null."""
    no_user = F.regexp_replace(authority, r"^.*@", "")
    p = F.regexp_extract(no_user, r"^(?:\[[^\]]*\]|[^:]*):([0-9]*)$", 1)
    return F.when(p != "", p)


def is_http_url(url: Column) -> Column:
    return F.lower(url).rlike(r"^https?://")


def host(url: Column) -> Column:
    """Host of an absolute URL: lower-cased, no port, no trailing dot."""
    return let(split_url(url), lambda p: host_of_authority(p["authority"]))


def surt(url: Column) -> Column:
    """Sort-friendly canonical key of an http(s) URL.

    Host lower-cased, trailing dot and one leading ``www.`` removed, labels
    reversed and joined by commas, a non-default port appended, then ``)``,
    the lower-cased path (``/`` if empty) and the query's parts sorted by byte
    order, joined by ``&`` and lower-cased.  Scheme, user info and fragment are
    dropped; percent-escapes stay as written.
    """

    def build(p: Column) -> Column:
        scheme = F.lower(p["scheme"])
        h = F.regexp_replace(host_of_authority(p["authority"]), r"^www\.", "")
        labels = F.array_join(F.reverse(F.split(h, r"\.")), ",")
        port = port_of_authority(p["authority"])
        default = F.when(scheme == "http", F.lit("80")).when(scheme == "https", F.lit("443"))
        port_part = F.when(port.isNotNull() & (port != default), F.concat(F.lit(":"), port)).otherwise(F.lit(""))
        path = F.when(p["path"] == "", F.lit("/")).otherwise(F.lower(p["path"]))
        query = F.when((p["query"].isNotNull()) & (p["query"] != ""),
                       F.concat(F.lit("?"), F.lower(F.array_join(F.array_sort(F.split(p["query"], "&")), "&")))
                       ).otherwise(F.lit(""))
        return F.concat(labels, port_part, F.lit(")"), path, query)

    return let(split_url(url), build)


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4 over a path, segment by segment."""

    def run(p: Column) -> Column:
        leading = p.startswith("/")
        segs = F.split(F.when(leading, F.substr(p, F.lit(2))).otherwise(p), "/")
        n = F.size(segs)

        def step(acc, i):
            s = F.get(segs, i - 1)
            last = i == n
            popped = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
            return (F.when(s == ".", F.when(last, F.array_append(acc, F.lit(""))).otherwise(acc))
                    .when(s == "..", F.when(last, F.array_append(popped, F.lit(""))).otherwise(popped))
                    .otherwise(F.array_append(acc, s)))

        out = F.aggregate(F.sequence(F.lit(1), n), F.array().cast("array<string>"), step)
        return F.when(p == "", F.lit("")).otherwise(
            F.concat(F.when(leading, F.lit("/")).otherwise(F.lit("")), F.array_join(out, "/")))

    return let(path, run)


def resolve(base: Column, ref: Column) -> Column:
    """Resolve a reference against a base URL (RFC 3986 section 5.2.2); null if either is null."""

    def with_parts(b: Column, r: Column) -> Column:
        def merged() -> Column:
            base_dir = F.regexp_extract(b["path"], r"^(.*/)", 1)
            return F.when(b["authority"].isNotNull() & (b["path"] == ""), F.concat(F.lit("/"), r["path"])) \
                .otherwise(F.concat(base_dir, r["path"]))

        scheme = F.coalesce(r["scheme"], b["scheme"])
        authority = F.when(r["scheme"].isNotNull() | r["authority"].isNotNull(), r["authority"]) \
            .otherwise(b["authority"])
        path = (F.when(r["scheme"].isNotNull() | r["authority"].isNotNull(), remove_dot_segments(r["path"]))
                .when(r["path"] == "", b["path"])
                .when(r["path"].startswith("/"), remove_dot_segments(r["path"]))
                .otherwise(remove_dot_segments(merged())))
        query = F.when(r["scheme"].isNull() & r["authority"].isNull() & (r["path"] == "") & r["query"].isNull(),
                       b["query"]).otherwise(r["query"])
        return F.concat(
            F.coalesce(F.concat(scheme, F.lit(":")), F.lit("")),
            F.coalesce(F.concat(F.lit("//"), authority), F.lit("")),
            path,
            F.coalesce(F.concat(F.lit("?"), query), F.lit("")),
            F.coalesce(F.concat(F.lit("#"), r["fragment"]), F.lit("")),
        )

    return F.when(base.isNotNull() & ref.isNotNull(),
                  let(split_url(base), lambda b: let(split_url(ref), lambda r: with_parts(b, r))))


def without_fragment(url: Column) -> Column:
    return F.regexp_replace(url, r"(?s)#.*$", "")


def top_level_domain(h: Column) -> Column:
    return F.substring_index(h, ".", -1)
