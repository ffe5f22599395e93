"""Keeping the scraped route pages up to date from one scrape to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cragline.sources.keyed_tables import BUCKETS, create_keyed_table, read_keyed_table, update_keyed_table

PAGES = "route_pages"


def store_route_pages(mp_routes: DataFrame, target: str, buckets: int = BUCKETS) -> None:
    """Store a first scrape below ``target``, by page (``src_row``)."""
    create_keyed_table(mp_routes, target, PAGES, "src_row", buckets)


def refresh_route_pages(mp_routes: DataFrame, target: str) -> DataFrame:
    """Bring the stored pages up to date with a later scrape and return them
    all with their ``change``: new pages are ``added``, those with any other
    value are ``updated``, and pages that the scrape lacks are kept as
    ``missing``. The same scrape again changes nothing in the table."""
    changes = update_keyed_table(mp_routes, target, PAGES)
    return read_keyed_table(mp_routes.sparkSession, target, PAGES).join(changes, "src_row")
