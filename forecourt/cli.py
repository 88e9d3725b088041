"""Run a job or a query from the command line."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from pkgutil import resolve_name

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from forecourt.models.body_style import train_body_style_model
from forecourt.models.price import train_price_model
from forecourt.models.quick_exit import train_quick_exit_model
from forecourt.models.segments import train_market_segments
from forecourt.models.store import ModelStore
from forecourt.operators.cleaning import RecordStages, Stage, clean_fields
from forecourt.operators.listings import to_listings
from forecourt.plans.dashboards import DashboardTotals, StarSchema, feed_to_dashboard
from forecourt.plans.feed_import import import_exports
from forecourt.plans.feed_table import exports_to_feed_table, follow_export
from forecourt.plans.listing_tables import (
    LatestListings,
    compact_feed,
    validate_records,
)
from forecourt.plans.scrape import crawl_to_feed, scrape_new_listings, scrape_runs
from forecourt.queries import catalogue
from forecourt.session import get_session
from forecourt.site import DETAIL_LAYOUT, DetailLayout, InvalidSelectorError, Site
from forecourt.sources.constants import empty_dataframe
from forecourt.sources.tables import (
    FEED_SCHEMA,
    URL_SCHEMA,
    MissingColumnsError,
    read_pages,
    read_parquet,
)
from forecourt.streaming.imports import ExportStream
from forecourt.streaming.monitors import CaptureWindowStream, LinkArrivalStream
from forecourt.streaming.prices import PriceDropStream, PriceTrendStream
from forecourt.streaming.seen_sets import (
    ExpiringDedupStream,
    FirstCaptureStream,
    ListingStream,
    RequestQueueStream,
)

# Build target -> job that takes the feed DataFrame and an output directory.
BUILDS: dict[str, Callable[[DataFrame, str], object]] = {
    "compacted": compact_feed,
    "validated": validate_records,
    "latest": lambda feed, output: LatestListings(feed.sparkSession, output).catch_up(
        feed
    ),
    "totals": lambda feed, output: DashboardTotals(feed.sparkSession, output).catch_up(
        feed
    ),
    "star-schema": lambda feed, output: StarSchema(feed.sparkSession, output).load(
        to_listings(feed)
    ),
    "price-model": lambda feed, output: train_price_model(to_listings(feed), output),
    "body-style-model": lambda feed, output: train_body_style_model(
        to_listings(feed), output
    ),
    "segment-model": lambda feed, output: train_market_segments(
        to_listings(feed), output
    ),
    "quick-exit-model": train_quick_exit_model,
}

# Stream name -> (job class, job fields set from CLI options).
STREAMS = {
    "listings": (ListingStream, {"layout", "stages"}),
    "first-captures": (FirstCaptureStream, set()),
    "expiring-dedup": (ExpiringDedupStream, set()),
    "capture-windows": (CaptureWindowStream, {"layout"}),
    "price-drops": (PriceDropStream, set()),
    "price-trend": (PriceTrendStream, set()),
    "exports": (ExportStream, set()),
    "request-queue": (RequestQueueStream, {"site"}),
    "link-arrivals": (LinkArrivalStream, {"site"}),
}
CLEANING_PRIORITY = 300


def run_crawl(args: Namespace) -> None:
    """Replay the crawl over stored pages and append each run's missing records to a CSV feed."""
    inputs = (args.start_urls, args.index_pages, args.detail_pages)
    records = crawl_to_feed(get_session(), *inputs, args.feed, args.site, _stages(args))
    print(f"appended {records.count()} records")


def run_scrape(args: Namespace) -> None:
    """Append records from listing pages, deduplicated by URL within each run, or across runs with --seen."""
    spark = get_session()
    pages = read_pages(spark, args.detail_pages)
    if args.seen:
        seen_urls = (
            read_parquet(spark, args.seen_before, URL_SCHEMA)
            if args.seen_before
            else empty_dataframe(spark, URL_SCHEMA)
        )
        records = scrape_new_listings(
            pages,
            seen_urls,
            args.feed,
            args.seen,
            _get_detail_layout(args),
            _stages(args),
        )
    elif args.seen_before:
        raise SystemExit("--seen-before needs --seen")
    else:
        records = scrape_runs(pages, args.feed, _get_detail_layout(args), _stages(args))
    print(f"appended {records.count()} records")


def run_import(args: Namespace) -> None:
    """Incrementally load a directory of CSV exports, quarantining malformed rows."""
    import_exports(get_session(), args.exports, args.output, args.growing)


def run_feed_table(args: Namespace) -> None:
    """Append new rows from CSV exports or a crawl's CSV feed to the feed table used by reports and models."""
    exports_to_feed_table(get_session(), args.exports, args.output, args.growing)


def run_follow(args: Namespace) -> None:
    """Load newly appended rows from a single CSV file into a feed table."""
    follow_export(get_session(), args.file, args.output)


def run_dashboard(args: Namespace) -> None:
    """Publish dashboard panels from a directory of CSV files."""
    feed_to_dashboard(get_session(), args.feed, args.output)


def run_build(args: Namespace) -> None:
    """Build or update a table or a model from the Parquet feed table."""
    BUILDS[args.name](
        read_parquet(get_session(), args.feed_table, FEED_SCHEMA), args.output
    )


def run_score(args: Namespace) -> None:
    """Score the listings of a Parquet feed table with a saved model."""
    spark = get_session()
    listings = to_listings(read_parquet(spark, args.feed_table, FEED_SCHEMA))
    ModelStore(spark, args.model).score(listings).write.parquet(args.output)


def run_stream(args: Namespace) -> None:
    """Run a streaming job on new files in a directory, once or continuously."""
    job_class, job_fields = STREAMS[args.name]
    if "site" in job_fields and not args.site:
        raise SystemExit(f"the stream {args.name} needs --site")
    if (args.site and job_fields.isdisjoint({"site", "layout"})) or (
        args.stages and "stages" not in job_fields
    ):
        raise SystemExit(
            f"the stream {args.name} has no use for {'record stages' if args.stages else '--site'}"
        )
    cli_options = {
        "site": args.site,
        "layout": _get_detail_layout(args),
        "stages": _stages(args),
    }
    options = {name: cli_options[name] for name in job_fields}
    job = job_class(
        get_session(),
        args.input,
        args.output,
        args.checkpoint,
        max_files_per_batch=args.max_files,
        **options,
    )
    job.start(args.every).awaitTermination()


def run_query(args: Namespace) -> None:
    """Run a built-in query on a data directory, and show the first rows or write the full result as Parquet."""
    result = catalogue()[args.name](get_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def list_queries(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in catalogue().items():
        print(f"{name:26}{query.__doc__}")


def _get_detail_layout(args: Namespace) -> DetailLayout:
    return args.site.detail if args.site else DETAIL_LAYOUT


def _stages(args: Namespace) -> RecordStages:
    stages = RecordStages()
    for priority, stage in args.stages or ():
        stages.register(priority, stage)
    return stages


def _parse_stage(text: str) -> tuple[int, Stage]:
    priority, _, name = text.partition("=")
    try:
        return int(priority), resolve_name(name)
    except (ValueError, ImportError, AttributeError) as error:
        raise ArgumentTypeError(
            f"{text} is not PRIORITY=module:function ({error})"
        ) from error


def make_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = ArgumentParser(prog="forecourt", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *path_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    site_kwargs = {
        "type": Site.from_file,
        "metavar": "FILE",
        "help": "a JSON description of the site",
    }
    crawl = add_command(
        "crawl", run_crawl, "start-urls", "index-pages", "detail-pages", "feed"
    )
    crawl.add_argument("--site", required=True, **site_kwargs)
    scrape = add_command("scrape", run_scrape, "detail-pages", "feed")
    scrape.add_argument("--site", **site_kwargs)
    scrape.add_argument("--seen", metavar="PATH", help="where to keep the seen set")
    scrape.add_argument(
        "--seen-before",
        metavar="PATH",
        help="a table of URLs that count as seen from the start",
    )
    for name, handler in (("import", run_import), ("feed-table", run_feed_table)):
        load = add_command(name, handler, "exports", "output")
        load.add_argument(
            "--growing",
            action="store_true",
            help="leave a last row without its line ending for later",
        )
    add_command("follow", run_follow, "file", "output")
    add_command("dashboard", run_dashboard, "feed", "output")
    add_command("build", run_build, "feed-table", "output").add_argument(
        "name", choices=BUILDS
    )
    add_command("score", run_score, "feed-table", "model", "output")
    stream = add_command("stream", run_stream, "input", "output", "checkpoint")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--site", **site_kwargs)
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep watching, for example '1 minute'"
    )
    stream.add_argument(
        "--max-files",
        type=int,
        metavar="N",
        help="take at most this many files per micro-batch",
    )
    for command in (crawl, scrape, stream):
        clean_kwargs = {
            "action": "append_const",
            "const": (CLEANING_PRIORITY, clean_fields),
        }
        command.add_argument(
            "--clean",
            dest="stages",
            **clean_kwargs,
            help="pass records through the cleaning stage",
        )
        stage_kwargs = {
            "action": "append",
            "type": _parse_stage,
            "metavar": "PRIORITY=module:function",
        }
        command.add_argument(
            "--stage",
            dest="stages",
            **stage_kwargs,
            help="pass records through a function of your own",
        )
    query = add_command("query", run_query, "data")
    query.add_argument("name", choices=catalogue(), metavar="name")
    query.add_argument("--output", metavar="PATH")
    add_command("queries", list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On an invalid path, column or selector, exit with an error message instead of a traceback."""
    try:
        args = make_parser().parse_args(argv)
        args.run(args)
    except (
        OSError,
        MissingColumnsError,
        InvalidSelectorError,
        AnalysisException,
    ) as error:
        raise SystemExit(f"forecourt: {error}") from error
