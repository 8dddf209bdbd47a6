"""Links of directory index pages.

Index pages are ordinary HTML with anchors in many spellings (upper-case tags and
attributes, single or no quotes, repeated attributes, entities, anchors inside
comments or scripts). Parsing uses the standard library's HTML tokenizer inside
an Arrow-batched UDF; resolution follows RFC 3986 via ``urllib.parse.urljoin``.
Everything after extraction (filters, safety rule, de-duplication) is Spark.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from almanac._shipping import ship_with_tasks

ship_with_tasks(__name__)


class _AnchorParser(HTMLParser):
    """Collects the href of every ``a`` start tag; the last href wins when repeated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def parse_marked_section(self, i, report=1):
        """A section of unknown kind, such as ``<![foo[x]]>``, is a comment up to its '>'."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report=0)

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        href = None
        for name, value in attrs:
            if name == "href":
                href = value
        if href is not None:
            self.hrefs.append(href)


def anchor_hrefs(html: str | None) -> list[str]:
    """The href values of all anchors of a page, in page order, entities decoded."""
    if not html:
        return []
    parser = _AnchorParser()
    parser.feed(html)
    parser.close()
    return parser.hrefs


def resolve(base: str, href: str) -> str:
    """``href`` resolved against ``base``; a malformed one stays as written, which no
    safety rule lets pass."""
    try:
        return urljoin(base, href)
    except ValueError:
        return href


LINK_TYPE = ArrayType(StructType([StructField("href", StringType()), StructField("url", StringType())]))


@F.pandas_udf(LINK_TYPE)
def page_links(base_url: pd.Series, html: pd.Series) -> pd.Series:
    """Per page: every anchor's href and its resolution against the page URL."""
    out = []
    for base, page in zip(base_url, html):
        out.append([{"href": h, "url": resolve(base, h)} for h in anchor_hrefs(page)])
    return pd.Series(out)


# RFC 3986 appendix B: scheme, authority and path of a URI reference.
_URI = r"^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)"


def url_scheme(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, _URI, 2))


def url_authority(url: Column) -> Column:
    return F.regexp_extract(url, _URI, 4)


def url_host(url: Column) -> Column:
    """Host of a URL: the authority without user information and port, lower case."""
    no_user = F.regexp_replace(url_authority(url), r"^.*@", "")
    return F.lower(F.regexp_replace(no_user, r":[0-9]*$", ""))


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, _URI, 5)


def is_file_link(href: Column) -> Column:
    """A link to a file: non-empty, not a directory ('/' at the end), not a sort link ('?')."""
    return href.isNotNull() & (href != F.lit("")) & ~href.endswith("/") & ~href.startswith("?")


def is_safe_link(url: Column, base_url: Column) -> Column:
    """Same scheme and host as the page and a path inside the page's directory."""
    return (
        (url_scheme(url) == url_scheme(base_url))
        & (url_host(url) == url_host(base_url))
        & url_path(url).startswith(url_path(base_url))
    )
