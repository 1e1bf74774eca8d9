"""Command-line interface. Run with ``python -m rentlens COMMAND ...`` or through spark-submit."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rentlens.plans.build import build_cities, rebuild_cities
from rentlens.plans.bundles import bundle_measures, open_bundle, publish_bundles
from rentlens.plans.load import Downloads, load_cities, load_tables
from rentlens.plans.reports import write_exploration_report, write_insight_report
from rentlens.plans.score import load_scorer, score_requests
from rentlens.plans.store import MarketStore
from rentlens.plans.train import train_models
from rentlens.queries import raw
from rentlens.queries.index import all_queries
from rentlens.schemas import CALENDAR, CSV_RECORDS, SCORING_REQUESTS
from rentlens.session import get_or_create_session
from rentlens.sources.city_table import filter_cities
from rentlens.sources.csv_files import stream_download_lines
from rentlens.sources.tables import read_table, stream_table
from rentlens.streaming.ingest import CalendarFileStream
from rentlens.streaming.rollup import RollupStream
from rentlens.streaming.scoring import ScoringStream

_OPTIONS = {
    "name": {"help": "name of the query or table"},
    "city": {"help": "name of the city"},
    "--data": {"required": True, "help": "folder of the raw Parquet tables"},
    "--store": {"required": True, "help": "folder of the market store"},
    "--folder": {
        "required": True,
        "help": "folder for the stream's tables and checkpoint",
    },
    "--cities": {"nargs": "+", "help": "only these cities"},
    "--downloads": {
        "help": "folder of CSV files, read instead of the csv_records table"
    },
    "--strict": {"action": "store_true", "help": "stop on unreadable input"},
    "--interval": {
        "help": "keep running, with a batch every so often, such as '1 minute'"
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}


def command(*options: str):
    """Register a ``Commands`` method as a subcommand that accepts the given options."""

    def decorator(method):
        method.options = (*options, "--output")
        return method

    return decorator


class Commands:
    """CLI subcommands. Each runs a job and returns a DataFrame describing the result."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args
        self.store = MarketStore(spark, args.store) if "store" in args else None
        self.data = (spark, args.data) if "data" in args else None

    @command("--data", "--store", "--cities", "--downloads")
    def build(self) -> DataFrame:
        """Run all four stages for the pending or named cities, resuming after a stop."""
        return build_cities(
            self.store, raw.read_pages(*self.data), self._downloads(), self.args.cities
        )

    @command("--data", "--store", "--cities", "--downloads")
    def rebuild(self) -> DataFrame:
        """Build stored cities anew from their downloaded files, resuming after a stop."""
        pages = raw.read_pages(*self.data)
        return rebuild_cities(self.store, pages, self._downloads(), self.args.cities)

    @command("--data", "--store", "--cities", "--downloads", "--strict")
    def load(self) -> DataFrame:
        """Load or refresh cities from their downloaded files."""
        pages = raw.read_pages(*self.data)
        args = self.args
        return load_cities(
            self.store, pages, self._downloads(), args.cities, args.strict
        )

    @command("--data", "--store", "--cities")
    def curate(self) -> DataFrame:
        """Load cities from the raw listings and calendar tables."""
        listings = raw.listings(*self.data)
        calendar = raw.calendar(*self.data)
        load_tables(self.store, listings, calendar, self.args.cities)
        return self.store.curated.read(self.args.cities).groupBy("city").count()

    @command("--store", "--cities")
    def train(self) -> DataFrame:
        """Tune, test and store the models of stored cities."""
        scores = train_models(self.store, self.args.cities).drop("n_train", "n_test")
        return self.store.models.read(self.args.cities)["readiness"].join(
            scores, "city", "left"
        )

    @command("--store", "--cities")
    def report(self) -> DataFrame:
        """Store the insights and statistics of stored cities."""
        write_insight_report(self.store, self.args.cities)
        return self.store.insights.read(self.args.cities)["index"]

    @command("--store", "--cities")
    def publish(self) -> DataFrame:
        """Combine each city's report and models into its bundle."""
        publish_bundles(self.store, self.args.cities)
        return self.store.bundles.read(self.args.cities)["summary"]

    @command("--data", "--store", "--cities")
    def explore(self) -> DataFrame:
        """Store the exploration report on the raw tables."""
        tables = [
            read(*self.data)
            for read in (raw.listings, raw.calendar, raw.location_fixes)
        ]
        write_exploration_report(self.store, *tables, self.args.cities)
        return self.store.exploration.read(self.args.cities)["index"]

    @command("--data", "--store")
    def score(self) -> DataFrame:
        """Answer the scoring requests with the stored models."""
        requests = read_table(*self.data, "scoring_requests", SCORING_REQUESTS)
        return score_requests(self.store, requests)

    @command("--store")
    def cities(self) -> DataFrame:
        """List the cities that the store holds."""
        return self.store.built_cities().orderBy("city")

    @command("city", "--store")
    def open(self) -> DataFrame:
        """Read all insights and statistics from one city's bundle."""
        return bundle_measures(open_bundle(self.store, self.args.city))

    @command("name", "--store", "--cities")
    def show(self) -> DataFrame:
        """Read a table of the store, such as progress, ledger, summary or an insight."""
        store = self.store
        name = self.args.name
        cities = self.args.cities
        for tables in (store.insights, store.exploration, store.models, store.bundles):
            if name in tables.types:
                return tables.read(cities)[name]
        readers = {
            "curated": lambda: store.curated.read(cities),
            "ledger": lambda: store.ledger.read().accepted,
            "progress": store.progress,
            "rejected_records": store.rejected_records.read,
            "skipped_cities": store.skipped_cities.read,
        }
        if name not in readers:
            raise SystemExit(f"the store has no table named {name!r}")
        return filter_cities(readers[name](), cities)

    @command("name", "--data")
    def query(self) -> DataFrame:
        """Run one of the ready-made queries."""
        queries = all_queries()
        if self.args.name not in queries:
            raise SystemExit(f"choose one of these queries: {', '.join(queries)}")
        return queries[self.args.name](*self.data)

    @command("--data", "--folder", "--downloads", "--interval")
    def stream_files(self) -> DataFrame:
        """Add calendar files to a table of nights as they arrive."""
        if self.args.downloads:
            records = stream_download_lines(self.spark, self.args.downloads)
        else:
            records = stream_table(*self.data, "csv_records", CSV_RECORDS)
        stream = CalendarFileStream(self.spark, self.args.folder)
        stream.start(records, self.args.interval).awaitTermination()
        return stream.files.read()

    @command("--data", "--folder", "--interval")
    def stream_rollup(self) -> DataFrame:
        """Keep the listing rollups current as calendar rows arrive."""
        stream = RollupStream(self.spark, self.args.folder)
        calendar = stream_table(*self.data, "calendar_raw", CALENDAR)
        stream.start(calendar, self.args.interval).awaitTermination()
        return stream.read()

    @command("--data", "--store", "--folder", "--interval")
    def stream_scores(self) -> DataFrame:
        """Answer scoring requests as they arrive."""
        stream = ScoringStream(self.spark, self.args.folder)
        requests = stream_table(*self.data, "scoring_requests", SCORING_REQUESTS)
        stream.start(
            requests, load_scorer(self.store), self.args.interval
        ).awaitTermination()
        return stream.answers.read()

    def _downloads(self) -> Downloads:
        return self.args.downloads or raw.read_records(*self.data)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="rentlens")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if hasattr(method, "options"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=method.__doc__
            )
            subparser.set_defaults(run=method)
            for option in method.options:
                subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    result = args.run(
        Commands(SparkSession.getActiveSession() or get_or_create_session(), args)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(100, truncate=60)
