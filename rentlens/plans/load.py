"""Load stage: build and store the curated table from downloaded files or raw tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    when,
    zeroifnull,
)

from rentlens.analysis.curation import (
    join_calendar_rollup,
    curate_listings,
    impute_listings,
    aggregate_calendar,
)
from rentlens.analysis.quality import unreadable_values
from rentlens.operators.joins import lookup_join
from rentlens.plans.store import MarketStore
from rentlens.scratch import materialize, materialize_steps, working_tables
from rentlens.session import run_concurrently
from rentlens.sources.catalog import offered_cities, source_catalog
from rentlens.sources.city_table import Cities, cities_to_df, filter_cities
from rentlens.sources.csv_files import read_downloads
from rentlens.sources.csv_records import FILE_FIELDS, parse_files
from rentlens.sources.parsed import Parsed

# A folder of plain and gzip CSV files, or a DataFrame of their records.
Downloads = str | DataFrame


@working_tables()
def load_tables(
    store: MarketStore, listings: DataFrame, calendar: DataFrame, cities: Cities = None
) -> None:
    """Curate the raw tables and store the result, overwriting the cities present in the input."""
    listings = filter_cities(listings, cities)
    store.curated.replace(curate_listings(listings, filter_cities(calendar, cities)))
    store.mark_finished("load", listings.select("city").distinct())


def load_cities(
    store: MarketStore,
    pages: DataFrame,
    downloads: Downloads,
    cities: Cities = None,
    strict: bool = False,
) -> DataFrame:
    """Load each city from its first listings and calendar files linked on the download pages.

    Only the loaded cities are overwritten. Returns each city's number of ``listings`` and its
    ``outcome``: 'added', 'replaced', or the reason it was skipped.
    Skipped cities and rejected records are also logged in the store. With ``strict``, a rejected
    record or an unparseable value raises InputError before anything is written.
    """
    offered = offered_cities(source_catalog(pages))
    if cities is not None:
        offered = cities_to_df(store.spark, cities).join(offered, "city", "left")
    load = partial(_load, store, offered, downloads, strict)
    return materialize_steps(store.spark, load, "load-report")


def _load(
    store: MarketStore, offered: DataFrame, records: Downloads, strict: bool
) -> DataFrame:
    if not isinstance(records, DataFrame):
        offered = materialize(offered, "offered")
        links = explode(array(*[f"{file_type}_link" for file_type in FILE_FIELDS]))
        records = read_downloads(
            store.spark, records, links=offered.select(links.alias("link"))
        )
    lookups = {
        "sources": partial(_find_sources, offered, records),
        "headers": partial(materialize, records.filter("record_no = 0"), "headers"),
    }
    sources, headers = run_concurrently(store.spark, lookups).values()

    def parse(file_type: str) -> Parsed:
        links = sources.filter("lack IS NULL").selectExpr(f"{file_type}_link AS link")
        matched = lookup_join(
            records, links, ["link"], spread_by=["record_no"], how="left_semi"
        )
        return parse_files(matched, file_type, headers=headers)

    reads = {
        "listings": lambda: parse("listings").materialized(),
        "rollup": lambda: _roll_up_calendar(parse("calendar")).materialized(),
    }
    listings, rollup = run_concurrently(store.spark, reads).values()
    if strict:
        listings.raise_if_rejected()
        rollup.raise_if_rejected()
        unreadable_values(listings.accepted, parse("calendar").accepted, strict=True)

    outcome = coalesce(
        "lack",
        when(col("count").isNull(), "no usable listing")
        .when(col("load"), "replaced")
        .otherwise("added"),
    )
    report = (
        sources.join(listings.accepted.groupBy("city").count(), "city", "left")
        .join(store.progress(), "city", "left")
        .select("city", zeroifnull("count").alias("listings"), outcome.alias("outcome"))
    )
    report = materialize(report, "load-report")
    joined = join_calendar_rollup(listings.accepted, rollup.accepted)
    writes = {
        "curated": lambda: store.curated.replace(impute_listings(joined)),
        "rejected": lambda: store.rejected_records.append(
            listings.rejected.union(rollup.rejected)
        ),
        "skipped": lambda: store.skipped_cities.append(report.filter("listings = 0")),
    }
    run_concurrently(store.spark, writes)
    store.mark_finished("load", report.filter("listings > 0"))
    return report


def _roll_up_calendar(calendar: Parsed) -> Parsed:
    """Aggregate the calendar per listing, preserving rejected records.

    Each rejected record forms its own group, so one scan yields both the rollup and the rejects.
    """
    rows = calendar.rows.withColumn("link", when(isnotnull("problem"), col("link")))
    extra_group_keys = [name for name in calendar.rejected_columns if name != "city"]
    rollup = aggregate_calendar(rows, also_by=extra_group_keys)
    return Parsed(
        rollup, tuple(rollup.drop(*extra_group_keys).columns), calendar.rejected_columns
    )


def _find_sources(sources: DataFrame, records: DataFrame) -> DataFrame:
    """Return each city's listings and calendar links, with any skip reason in ``lack``."""
    downloaded = records.select("link").distinct()
    link_checks, file_checks = [], []
    for file_type in FILE_FIELDS:
        link_col = f"{file_type}_link"
        has_file_col = f"has_{file_type}"
        files = downloaded.selectExpr(f"link AS {link_col}", f"true AS {has_file_col}")
        sources = sources.join(files, link_col, "left")
        link_checks.append(when(col(link_col).isNull(), f"no {file_type} link"))
        file_checks.append(
            when(col(has_file_col).isNull(), f"{file_type} file not downloaded")
        )
    return materialize(
        sources.withColumn("lack", coalesce(*link_checks, *file_checks)), "sources"
    )
