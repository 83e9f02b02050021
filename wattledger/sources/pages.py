"""Extract links from stored HTML pages."""

import html.entities
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    lit,
    pandas_udf,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    try_element_at,
    when,
)

from wattledger.functions.columns import prevent_inlining

# Matches attributes up to the end of a tag; a quoted value may contain ">".
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""

# Comments, scripts and other tags are matched too, so that their contents are not mistaken for
# anchors. Only anchors populate the capture group.
_MARKUP_PATTERN = "(?is)" + "|".join(
    (
        r"<!--.*?(?:--!?>|\z)",
        *(
            rf"<{tag}(?=[\s/>]).*?(?:</{tag}(?=[\s/>])|\z)"
            for tag in ("script", "style", "textarea", "title")
        ),
        rf"<a(?=[\s/])({_ATTRIBUTES_PATTERN})>",
        rf"<[a-z]{_ATTRIBUTES_PATTERN}(?:>|\z)",
    )
)

# Likewise, every attribute is matched, but only ``href`` populates the capture group.
_ATTRIBUTE_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+'|\S*+)"""
_HREF_PATTERN = rf"(?i)href\s*+=\s*+({_ATTRIBUTE_VALUE_PATTERN})|[^\s/=]++(?:\s*+=\s*+{_ATTRIBUTE_VALUE_PATTERN})?+"
_QUOTED_PATTERN = r"""(?s)\A(["'])(.*)\1\z"""
_ENTITY_PATTERN = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z0-9]+[;=]?)")
_ORIGIN_PATTERN = r"^[^:/?#]+://[^/?#]*"


def extract_links(pages: DataFrame, pattern: str) -> DataFrame:
    """Extract the anchors whose ``href`` contains a match for the regex ``pattern``.

    ``link_no`` numbers a page's matches from 1 in document order, and ``link_url`` is the page's
    scheme and host followed by the ``href``. Pages are parsed in the JVM; only ``href`` values with
    an ampersand are passed to a pandas UDF, since Spark has no built-in to decode HTML entities.
    """
    anchors = array_remove(regexp_extract_all("html", lit(_MARKUP_PATTERN), 1), "")
    hrefs = array_remove(regexp_extract_all("attributes", lit(_HREF_PATTERN), 1), "")
    raw_href = regexp_replace(try_element_at(hrefs, lit(-1)), _QUOTED_PATTERN, "$2")
    links = (
        pages.withColumn("origin", regexp_extract("url", _ORIGIN_PATTERN, 0))
        .select(
            "page_id", "origin", posexplode(anchors).alias("position", "attributes")
        )
        .withColumn("href", prevent_inlining(raw_href))
        .withColumn("href", _decode_entities(col("href")))
        .where(col("href").rlike(pattern))
    )
    return links.select(
        "page_id",
        row_number()
        .over(Window.partitionBy("page_id").orderBy("position"))
        .alias("link_no"),
        "href",
        concat("origin", "href").alias("link_url"),
    )


def _decode_entities(text: Column) -> Column:
    # Decode only complete entity names, so that the "&reg" in "?a=1&region=2" is left unchanged.
    def decode_entity(match: re.Match) -> str:
        return (
            html.unescape(match[0])
            if match[1][0] == "#"
            else html.entities.html5.get(match[1], match[0])
        )

    @pandas_udf("string")
    def decode(values: pd.Series) -> pd.Series:
        return values.map(
            lambda value: _ENTITY_PATTERN.sub(decode_entity, value), na_action="ignore"
        )

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for the filter on its result.
    return coalesce(decode.asNondeterministic()(when(text.contains("&"), text)), text)
