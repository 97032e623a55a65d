"""Text Column helpers: missing-value tokens, alias recoding and URL path encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that the water files use for "no value"; a field equal to one of them is NULL.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_if_missing(text: Column | str, tokens: list[str] | None = None) -> Column:
    """NULL when the whole value is a missing-value token, else the value unchanged."""
    c = _c(text)
    return F.when(~c.isin(tokens if tokens is not None else MISSING_TOKENS), c)


def path_segment_encode(text: Column | str) -> Column:
    """Percent-encode text as a URL path segment.

    UTF-8 bytes other than A-Z, a-z, 0-9 and ``- . _ ~`` become upper-case ``%XX``, so a space is
    ``%20``. ``url_encode`` does form encoding (space as '+', '*' kept, '~' encoded); the three
    differences are fixed afterwards. A literal '+' is already ``%2B`` by then.
    """
    form = F.url_encode(_c(text))
    return F.replace(
        F.replace(F.replace(form, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")),
        F.lit("%7E"),
        F.lit("~"),
    )


def shortest_number_text(x: Column | str) -> Column:
    """A double as the shortest plain decimal text that reads back as the same double (48.8566).

    Small and large values come without an exponent: 0.0005, not 5.0E-4.
    """
    text = _c(x).cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,20)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)
