"""HTML title extraction.

The first ``<title>`` element outside comments and script elements is found
with one left-to-right regular-expression scan in the JVM; only titles that
contain a character reference cross into Python to be decoded.
"""

import html
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframes.functions.headers import let

# Executors run the UDF below without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tokens in document order: a comment, a script element or a title element.
# Unterminated ones run to the end of the text.
_TOKENS = (r"(?is)<!--.*?(?:-->|\z)"
           r"|<script(?:\s[^>]*)?>.*?(?:</script\s*>|\z)"
           r"|<title(?:\s[^>]*)?>.*?(?:</title\s*>|\z)")


@F.pandas_udf(T.StringType())
def unescape(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else html.unescape(t))


def raw_title(body: Column) -> Column:
    """Text inside the first title element, undecoded; '' without one."""

    def pick(tokens: Column) -> Column:
        first = F.get(F.filter(tokens, lambda t: F.lower(F.substr(t, F.lit(1), F.lit(6))) == "<title"), 0)
        inner = F.regexp_replace(F.regexp_replace(first, r"(?is)^<title(?:\s[^>]*)?>", ""),
                                 r"(?is)</title\s*>$", "")
        return F.coalesce(inner, F.lit(""))

    return F.when(body.isNotNull(), let(F.regexp_extract_all(body, F.lit(_TOKENS), 0), pick))


def clean_title(raw: Column) -> Column:
    """Decode character references, collapse white space, trim.

    ``raw`` should be a plain column: it is referenced more than once.
    """
    decoded = F.coalesce(unescape(F.when(raw.contains("&"), raw)), raw)
    return F.btrim(F.regexp_replace(decoded, r"[ \t\r\n]+", " "), F.lit(" "))
