"""Directory listings: current index page per directory, its file links, the links
rejected by the safety rule, storage keys, changes between fetches and fetch health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.sources.listings import is_file_link, is_safe_link, page_links, url_path

MIRROR_PREFIX = "bls-data"


def current_listings(dir_listings: DataFrame) -> DataFrame:
    """Per base_url the successful fetch (status 200) with the greatest fetched_at
    (ties: larger listing_id). The choice is made on the small columns; the page
    HTML of the winners is joined back afterwards."""
    ok = dir_listings.where(F.col("status") == 200)
    winners = ok.groupBy("base_url").agg(F.max(F.struct("fetched_at", "listing_id")).alias("w")).select(
        F.col("w.listing_id").alias("listing_id")
    )
    return ok.join(winners, "listing_id", "left_semi").select("listing_id", "base_url", "fetched_at", "html")


def _file_links(pages: DataFrame) -> DataFrame:
    """(listing_id, base_url, fetched_at, href, url) for every anchor passing the file-link filter."""
    links = pages.select(
        "listing_id", "base_url", "fetched_at", F.explode(page_links("base_url", "html")).alias("link")
    ).select("listing_id", "base_url", "fetched_at", F.col("link.href").alias("href"), F.col("link.url").alias("url"))
    return links.where(is_file_link(F.col("href")))


def page_file_links(pages: DataFrame) -> DataFrame:
    """Safe file links per page, one row per (listing_id, url)."""
    links = _file_links(pages)
    return (
        links.where(is_safe_link(F.col("url"), F.col("base_url")))
        .select("listing_id", "base_url", "fetched_at", "url")
        .dropDuplicates(["listing_id", "url"])
    )


def listed_links(dir_listings: DataFrame) -> DataFrame:
    """Safe file links of each directory's current page: base_url, listing_id, url."""
    return page_file_links(current_listings(dir_listings)).select("base_url", "listing_id", "url")


def unsafe_listing_links(dir_listings: DataFrame) -> DataFrame:
    """File links on current pages that resolve outside their directory (never fetched)."""
    links = _file_links(current_listings(dir_listings))
    return (
        links.where(~is_safe_link(F.col("url"), F.col("base_url")))
        .select("base_url", "listing_id", "href", "url")
        .dropDuplicates(["base_url", "href"])
    )


def full_key(url: "F.Column", prefix: str = MIRROR_PREFIX) -> "F.Column":
    """Prefix, '/', then the url's path without its leading slashes."""
    return F.concat(F.lit(prefix + "/"), F.regexp_replace(url_path(url), r"^/+", ""))


def relative_key(url: "F.Column", base_url: "F.Column", prefix: str = MIRROR_PREFIX) -> "F.Column":
    """Prefix, '/', then the url's path with every occurrence of the directory path removed."""
    return F.concat(F.lit(prefix + "/"), F.replace(url_path(url), url_path(base_url), F.lit("")))


def mirror_object_keys(dir_listings: DataFrame, prefix: str = MIRROR_PREFIX) -> DataFrame:
    """Both storage layouts for every safe listed file, flagging relative-key collisions."""
    links = listed_links(dir_listings).dropDuplicates(["url"])
    keyed = links.select(
        "url",
        full_key(F.col("url"), prefix).alias("full_key"),
        relative_key(F.col("url"), F.col("base_url"), prefix).alias("relative_key"),
    )
    w = Window.partitionBy("relative_key")
    return keyed.withColumn("collision", F.count(F.lit(1)).over(w) > 1)


def listing_changes_over_time(dir_listings: DataFrame) -> DataFrame:
    """Files that appeared or disappeared between consecutive successful fetches of
    each directory.

    Pages are numbered per directory; the previous page's links are shifted one
    page forward and full-outer joined with each page's links on
    (base_url, page, url), so the comparison is an equi-join, never a pairing.
    """
    pages = dir_listings.where(F.col("status") == 200).select("listing_id", "base_url", "fetched_at", "html")
    order = Window.partitionBy("base_url").orderBy("fetched_at", "listing_id")
    numbered = pages.select("listing_id", "base_url", "fetched_at", F.row_number().over(order).alias("page"))
    links = page_file_links(pages).join(numbered.select("listing_id", "page"), "listing_id").select("base_url", "page", "url")
    current = links.withColumn("here", F.lit(True))
    previous = links.select("base_url", (F.col("page") + 1).alias("page"), "url").withColumn("before", F.lit(True))
    compared = current.join(previous, ["base_url", "page", "url"], "full_outer")
    change = (
        F.when(F.col("here").isNull(), "disappeared").when(F.col("before").isNull(), "appeared")
    )
    changes = compared.select("base_url", "page", "url", change.alias("change")).where(F.col("change").isNotNull())
    return changes.join(numbered, ["base_url", "page"]).where(F.col("page") > 1).select(
        "base_url", "listing_id", "fetched_at", "url", "change"
    )


def listing_fetch_health(dir_listings: DataFrame) -> DataFrame:
    """Per directory: fetches, failures, refusals (403), last success and last status."""
    status = F.col("status")
    return dir_listings.groupBy("base_url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(status != 200).alias("failures"),
        F.count_if(status == 403).alias("refused"),
        F.max(F.when(status == 200, F.col("fetched_at"))).alias("last_success_at"),
        F.max_by(status, F.struct("fetched_at", "listing_id")).alias("last_status"),
    )
