"""CLI with one subcommand per job, for scheduled or manual runs. Failed jobs exit non-zero."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from shelfscout.functions.json_values import to_json_message
from shelfscout.functions.times import utc_now
from shelfscout.inference.batch import (
    ResponseSource,
    LoggedResponseSource,
    live_response_source,
    no_replies,
)
from shelfscout.inference.models import Model, chat_endpoint
from shelfscout.learning.predictors import PREDICTORS
from shelfscout.plans import (
    analysis,
    ingest,
    learning,
    maintenance,
    publishing,
    research,
    setup,
)
from shelfscout.plans.backfill import backfill_schedule
from shelfscout.plans.indexing import INDEXES, build_indexes
from shelfscout.plans.reporting import VIEWS, LiveReports
from shelfscout.plans.rescoring import import_and_rescore, retry_failed_calls
from shelfscout.queries.index import all_queries
from shelfscout.rules import RETENTION_DAYS, PRESET_PLANS, SearchPlan
from shelfscout.session import build_session
from shelfscout.sources.schemas import FEED_SCHEMAS, RESEARCH_TABLES
from shelfscout.sources.tables import scan_validated_table
from shelfscout.sources.warehouse import Replace, Warehouse
from shelfscout.streaming import alerts, catalogue, memory, scores, sightings
from shelfscout.streaming.feeds import Feed, get_change_feed

Job = Callable[[Warehouse, Namespace], None]

# Maps each streaming job to its start function and source tables.
STREAMS = {
    "research": (catalogue.stream_research, ["raw_pages"]),
    "research-alerts": (catalogue.stream_research_alerts, ["raw_pages"]),
    "store-products": (catalogue.stream_store_products, ["listings"]),
    "collection-counts": (sightings.stream_collection_counts, ["listings"]),
    "price-drops": (sightings.stream_price_drops, ["listings"]),
    "reply-scoring": (scores.stream_reply_scoring, ["model_replies"]),
    "upsert-metrics": (scores.stream_upsert_metrics, ["metric_updates"]),
    "store-scorings": (
        scores.stream_store_scorings,
        ["products", "product_metrics", "metric_updates"],
    ),
    "alerts": (alerts.stream_alerts, ["products", "product_metrics"]),
    "product-alerts": (alerts.stream_product_alerts, ["products", "product_metrics"]),
    "unscored": (
        alerts.stream_unscored_products,
        ["products", "product_metrics", "clock_ticks"],
    ),
}
DOWNSTREAM_STREAMS = ("alerts", "product-alerts", "unscored")


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _parse_utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


_OPTIONS = {
    "--as-of": {
        "type": _parse_utc_time,
        "help": "the run's time, ISO 8601 in UTC (default: now)",
    },
    "--start": {
        "type": _parse_utc_time,
        "required": True,
        "help": "the first time to cover",
    },
    "--input": {"required": True, "help": "the Parquet files that the job reads"},
    "--tables": {"help": "a folder that holds <table>.parquet"},
    "--plan": {
        "choices": PRESET_PLANS,
        "help": "a standing plan, in place of the next two",
    },
    "--keywords": {
        "help": "comma-separated search keywords (default: 'trending products')"
    },
    "--categories": {"help": "comma-separated category labels"},
    "--replies": {"help": "a Parquet log of model replies to use in place of a model"},
    "--model": {
        "nargs": 2,
        "metavar": ("URL", "NAME"),
        "help": "a chat-completions endpoint",
    },
    "--attempts": {
        "type": int,
        "default": 3,
        "help": "the most calls per prompt (default: 3)",
    },
    "--limit": {
        "type": int,
        "help": "analyse only this many of the newest due products",
    },
    "--days": {
        "type": int,
        "default": RETENTION_DAYS,
        "help": "days to keep (default: 30)",
    },
    "--every": {"help": "keep running with this interval, such as '1 minute'"},
    "--max-files": {"type": int, "help": "the most files per feed in one batch"},
    "--follow": {
        "action": "store_true",
        "help": "read products and analyses from the warehouse",
    },
    "--lateness": {
        "type": _parse_minutes,
        "default": alerts.ALLOWED_LATENESS,
        "help": "minutes that 'unscored' waits for a delayed score (default: 60)",
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "the most rows to print (default: 20)",
    },
    "--output": {"help": "a new folder for all rows as Parquet, in place of printing"},
    "view": {"choices": (*VIEWS, "market_report")},
    "predictor": {"choices": PREDICTORS},
    "table": {"help": "a table of the warehouse"},
    "stream": {"choices": STREAMS},
    "feeds": {"help": "a folder with one subfolder of arriving files per table"},
    "query": {
        "choices": all_queries(),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "snapshot": {"help": "a folder that holds <table>.parquet"},
}
_SEARCH_OPTIONS = ("--plan", "--keywords", "--categories")
_RESPONSE_OPTIONS = ("--replies", "--model", "--attempts")
_MODEL_OPTIONS = ("--as-of", *_RESPONSE_OPTIONS)
_STREAMING_OPTIONS = ("--follow", "--every", "--max-files", "--lateness")

_COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = (job, options)
        return job

    return register


def _read_input(warehouse: Warehouse, args: Namespace, table: str) -> DataFrame:
    return scan_validated_table(warehouse.spark, args.input, table)


def _resolve_search_plan(args: Namespace) -> SearchPlan:
    if args.plan and (args.keywords or args.categories):
        raise SystemExit("Give either --plan or --keywords and --categories.")
    return PRESET_PLANS.get(args.plan) or SearchPlan.parse(
        args.keywords, args.categories
    )


def _build_model(args: Namespace) -> Model:
    return chat_endpoint(*args.model, attempts=args.attempts)


def _build_response_source(
    warehouse: Warehouse, args: Namespace, clock: Callable[[], datetime] | None = None
) -> ResponseSource:
    if args.model and args.replies:
        raise SystemExit("Give either --model or --replies.")
    if args.model:
        return live_response_source(
            warehouse, _build_model(args), clock or (lambda: args.as_of)
        )
    if args.replies:
        return LoggedResponseSource(
            scan_validated_table(warehouse.spark, args.replies, "model_replies")
        )
    return no_replies


@_register_command("setup", "--tables")
def _setup(warehouse: Warehouse, args: Namespace) -> None:
    """Create the research tables, empty or loaded from a directory, and print an audit report."""
    paths = {
        table: f"{args.tables}/{table}.parquet"
        for table in RESEARCH_TABLES
        if args.tables
    }
    setup.load_research_tables(warehouse, paths)
    setup.audit_research_tables(warehouse).show(100, truncate=False)


@_register_command("research", "--input", *_SEARCH_OPTIONS, *_MODEL_OPTIONS, "--limit")
def _research(warehouse: Warehouse, args: Namespace) -> None:
    """Collect, store, analyse, report and notify. Rerun with the same --as-of to resume."""
    pages_df = _read_input(warehouse, args, "raw_pages")
    response_source = _build_response_source(warehouse, args)
    result = research.research_run(
        warehouse,
        pages_df,
        response_source,
        args.as_of,
        _resolve_search_plan(args),
        args.limit,
    )
    if result.error_text:
        raise SystemExit(f"{result.workflow_id} failed: {result.error_text}")
    print(result.workflow_id, result.status)


@_register_command("backfill", "--input", "--start", "--as-of")
def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill a new warehouse from archived pages, reproducing scheduled runs up to --as-of."""
    pages_df = _read_input(warehouse, args, "raw_pages")
    backfill_schedule(warehouse, pages_df, args.start, args.as_of).orderBy(
        "run_at"
    ).show()


@_register_command("collect", "--input", *_SEARCH_OPTIONS)
def _collect(warehouse: Warehouse, args: Namespace) -> None:
    """Extract listings for a search plan from stored pages without storing products."""
    ingest.collect_listings(
        warehouse, _read_input(warehouse, args, "raw_pages"), _resolve_search_plan(args)
    )


@_register_command("validate", "--input")
def _validate(warehouse: Warehouse, args: Namespace) -> None:
    """Validate listings and split them into valid and rejected records."""
    ingest.validate_and_store_listings(
        warehouse, _read_input(warehouse, args, "listings")
    )


@_register_command("store", "--input", "--as-of")
def _store(warehouse: Warehouse, args: Namespace) -> None:
    """Insert new offers from listings into the catalogue."""
    ingest.store_products(
        warehouse, _read_input(warehouse, args, "listings"), args.as_of
    )


@_register_command("import-exports", "--input", "--as-of")
def _import_exports(warehouse: Warehouse, args: Namespace) -> None:
    """Import JSON Lines exports and insert new offers into the catalogue."""
    ingest.import_listing_exports(
        warehouse, _read_input(warehouse, args, "listing_exports")
    )
    imported_df = warehouse.table("imported_listings")
    ingest.store_products(warehouse, imported_df, args.as_of, ingest.IMPORTED_LISTINGS)


@_register_command("import-and-rescore", "--input", *_MODEL_OPTIONS)
def _import_and_rescore(warehouse: Warehouse, args: Namespace) -> None:
    """Import JSON Lines exports and rescore products whose competition changes as a result."""
    exports_df = _read_input(warehouse, args, "listing_exports")
    import_and_rescore(
        warehouse, exports_df, args.as_of, _build_response_source(warehouse, args)
    ).show()


@_register_command("retry", "--as-of", "--model", "--attempts")
def _retry(warehouse: Warehouse, args: Namespace) -> None:
    """Retry logged model calls that never succeeded."""
    if not args.model:
        raise SystemExit("Retrying needs --model.")
    retried_df = retry_failed_calls(warehouse, _build_model(args), args.as_of)
    warehouse.commit(Replace("retried_calls", retried_df))
    warehouse.table("retried_calls").show()


@_register_command("analyze", *_MODEL_OPTIONS, "--limit")
def _analyze(warehouse: Warehouse, args: Namespace) -> None:
    """Score products that are due for analysis."""
    analysis.analyze_due_products(
        warehouse, args.as_of, _build_response_source(warehouse, args), args.limit
    )


@_register_command("merge-updates", "--input")
def _merge_updates(warehouse: Warehouse, args: Namespace) -> None:
    """Merge a log of completed analyses into the score history."""
    analysis.merge_metric_updates(
        warehouse, _read_input(warehouse, args, "metric_updates")
    )


@_register_command("keywords", *_MODEL_OPTIONS)
def _keywords(warehouse: Warehouse, args: Namespace) -> None:
    """Extract keywords for every product and upsert the primary ones into the tracked keywords."""
    response_source = _build_response_source(warehouse, args)
    if response_source is no_replies:
        raise SystemExit("Keywords come from a model. Give --model or --replies.")
    analysis.analyze_keywords(warehouse, response_source)
    analysis.refresh_keywords(warehouse, response_source, args.as_of)


@_register_command("report", "--as-of")
def _report(warehouse: Warehouse, args: Namespace) -> None:
    """Write the market report as a JSON document."""
    publishing.publish_market_report(warehouse, args.as_of)


@_register_command("view", "view", "--as-of", "--rows", "--output")
def _view(warehouse: Warehouse, args: Namespace) -> None:
    """Output a view or the market report from the warehouse tables as JSON Lines or Parquet."""
    reports = LiveReports(warehouse.spark, warehouse.root)
    df = (
        reports.view(args.view)
        if args.view in VIEWS
        else reports.market_report(args.as_of)
    )
    if args.output:
        df.write.parquet(args.output)
        return
    for (line,) in df.limit(args.rows).select(to_json_message(struct("*"))).collect():
        print(line)


@_register_command("monitor", "--as-of")
def _monitor(warehouse: Warehouse, args: Namespace) -> None:
    """Raise an alert for high-scoring products added in the last hour."""
    publishing.monitor_opportunities(warehouse, args.as_of)


@_register_command("announce")
def _announce(warehouse: Warehouse, args: Namespace) -> None:
    """Write a completion notification for each finished session that does not have one yet."""
    publishing.announce_completed_sessions(warehouse)


@_register_command("price-history", "--input")
def _price_history(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the price history from listings."""
    publishing.publish_price_history(
        warehouse, _read_input(warehouse, args, "listings")
    )


@_register_command("clean", "--as-of", "--days")
def _clean(warehouse: Warehouse, args: Namespace) -> None:
    """Delete products past the retention period that never qualified as winning products."""
    maintenance.apply_retention(warehouse, args.as_of, args.days)


@_register_command("trim")
def _trim_stream_state(warehouse: Warehouse, args: Namespace) -> None:
    """Remove streaming state for deleted products and for scores that are no longer pending."""
    memory.compact_state_tables(warehouse).show(truncate=False)


@_register_command("repair")
def _repair(warehouse: Warehouse, args: Namespace) -> None:
    """Merge duplicate products and analyses."""
    maintenance.repair_duplicates(warehouse)


@_register_command("compact", "table")
def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact a table into fewer, larger files."""
    maintenance.compact(warehouse, args.table)


@_register_command("index")
def _index(warehouse: Warehouse, args: Namespace) -> None:
    """Build the inverted indexes that small jobs use for catalogue lookups."""
    build_indexes(warehouse, *INDEXES)


@_register_command("train", "predictor")
def _train(warehouse: Warehouse, args: Namespace) -> None:
    """Train and save a predictor, and store its predictions."""
    learning.train_predictor(warehouse, PREDICTORS[args.predictor])


@_register_command("predict", "predictor")
def _predict(warehouse: Warehouse, args: Namespace) -> None:
    """Run a saved predictor and store its predictions."""
    learning.apply_predictor(warehouse, PREDICTORS[args.predictor])


@_register_command("niches")
def _cluster_niches(warehouse: Warehouse, args: Namespace) -> None:
    """Cluster the catalogue into niches by title similarity."""
    learning.find_niches(warehouse)


@_register_command("stream", "stream", "feeds", *_STREAMING_OPTIONS, *_RESPONSE_OPTIONS)
def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job until all available data is processed, or indefinitely with --every."""
    if args.follow and args.stream not in DOWNSTREAM_STREAMS:
        raise SystemExit(
            f"Only these streams can follow the warehouse: {', '.join(DOWNSTREAM_STREAMS)}."
        )

    def resolve_feed(table: str) -> Feed:
        if args.follow and table in FEED_SCHEMAS:
            return get_change_feed(warehouse, table)
        return Feed(warehouse.spark, f"{args.feeds}/{table}", table, args.max_files)

    start_query, tables = STREAMS[args.stream]
    if tables == ["raw_pages"]:
        start_query = partial(
            start_query, replies=_build_response_source(warehouse, args, utc_now)
        )
    if args.stream == "unscored":
        start_query = partial(start_query, lateness=args.lateness)
    streams = (resolve_feed(table).stream() for table in tables)
    start_query(*streams, warehouse, interval=args.every).awaitTermination()


@_register_command("query", "query", "snapshot", "--as-of", "--model")
def _query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a query on a snapshot directory and save the result to the table query_<name>."""
    query = all_queries()[args.query]
    parameters = inspect.signature(query).parameters
    kwargs = {"as_of": args.as_of} if "as_of" in parameters else {}
    if "model" in parameters and args.model:
        kwargs["model"] = chat_endpoint(*args.model)
    elif (
        "model" in parameters and parameters["model"].default is inspect.Parameter.empty
    ):
        raise SystemExit(f"{args.query} needs --model.")
    result_df = query(warehouse.spark, args.snapshot, **kwargs)
    warehouse.commit(Replace(f"query_{args.query}", result_df))
    warehouse.table(f"query_{args.query}").show()


@_register_command("show", "table")
def _show(warehouse: Warehouse, args: Namespace) -> None:
    """Print the first rows of a table."""
    warehouse.table(args.table).show(truncate=60)


def build_parser() -> ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = ArgumentParser(prog="shelfscout", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--warehouse", required=True, help="the folder of the working tables"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(job=job, as_of=utc_now().replace(microsecond=0))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfscout").setLevel(logging.INFO)
    args.job(Warehouse(build_session(), args.warehouse), args)
