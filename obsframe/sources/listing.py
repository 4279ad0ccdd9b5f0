"""File manifests from fetched directory-listing pages.

A listing page is an HTML table: a few heading rows (column names, a rule, the
parent-directory link), then one row per file, then a closing rule. Its rows
become a manifest: the text of each row's first link is the file name (the
``href`` may carry extras such as ``?download=1``), and the file URL is the
page URL followed by that name.

The extraction runs on whole pages with Spark's regular-expression functions,
one page per row, so pages are processed where they are read and nothing is
shuffled. The patterns expect closed, unnested row elements; tag names may be
in any case and rows may span lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HTML entities decoded in link text; ``&amp;`` goes last so that an escaped
# entity such as ``&amp;lt;`` decodes to the text ``&lt;``.
ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&nbsp;", "\u00a0"), ("&amp;", "&"))

# Characters trimmed from both ends of a file name: space and no-break space.
TRIMMED = " \u00a0"


def row_pattern(tag: str) -> str:
    """Regex capturing the inside of each ``<tag ...>...</tag>`` element."""
    return rf"(?is)<{tag}(?:\s[^>]*)?>(.*?)</{tag}\s*>"


# First link of a row and the text inside it.
LINK_PATTERN = r"(?is)<a(?:\s[^>]*)?>(.*?)</a\s*>"
HAS_LINK_PATTERN = r"(?is)<a(?:\s[^>]*)?>"
TAG_PATTERN = r"(?s)<[^>]*>"


def link_text(row_html: Column) -> Column:
    """Text of the first link of a row: inner tags removed, basic entities decoded, spaces trimmed."""
    text = F.regexp_replace(F.regexp_extract(row_html, LINK_PATTERN, 1), TAG_PATTERN, "")
    for entity, char in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.btrim(text, F.lit(TRIMMED))


def listing_manifest(
    pages: DataFrame,
    row_tag: str = "tr",
    skip: int = 3,
    url_col: str = "url",
    html_col: str = "html",
    keep: tuple[str, ...] = ("page_id",),
) -> DataFrame:
    """One manifest row per listed file: ``*keep, pos, file_name, file_url``.

    Rows of a page are its ``row_tag`` elements numbered ``pos`` from 0 in
    page order; rows with ``pos < skip`` and rows without a link are dropped.
    A row whose link text is empty is kept with an empty name. The same file
    on two pages gives two rows.
    """
    rows = pages.select(
        *keep,
        F.col(url_col).alias("_url"),
        F.posexplode(F.regexp_extract_all(F.col(html_col), F.lit(row_pattern(row_tag)), F.lit(1))).alias("pos", "_row"),
    )
    kept = rows.where((F.col("pos") >= skip) & F.col("_row").rlike(HAS_LINK_PATTERN))
    name = link_text(F.col("_row"))
    return kept.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        name.alias("file_name"),
        F.concat(F.col("_url"), name).alias("file_url"),
    )


# Year folder of a listing URL such as ``.../daily-summary/1931/p0000/``.
YEAR_IN_URL = r"daily-summary/([0-9]{4})"


def year_of_url(url: Column, pattern: str = YEAR_IN_URL) -> Column:
    """The four-digit year following ``daily-summary/`` in a URL, as int (NULL when absent)."""
    y = F.regexp_extract(url, pattern, 1)
    return F.when(y != "", y.cast("int"))
