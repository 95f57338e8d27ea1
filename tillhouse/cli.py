"""Load, refresh, restore and validate the data warehouse of a multi-branch retailer."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from inspect import signature

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.catalogue import discover_queries
from tillhouse.changes import corrections
from tillhouse.changes.members import upsert_members
from tillhouse.errors import ConstraintViolation, TillhouseError
from tillhouse.model.branch import (
    BRANCH_CATEGORY,
    BRANCH_CUSTOMER,
    BRANCH_PRODUCT,
    BRANCH_SALE,
    BRANCH_SALE_ITEM,
)
from tillhouse.model.incoming import (
    CUSTOMER_DELTA,
    PRODUCT_DELTA,
    RAW_EXTRACT,
    SALE_FEED,
)
from tillhouse.model.period import Period
from tillhouse.model.table import Table
from tillhouse.model.warehouse import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    LAYERS,
    MERGE_LOG,
    RENUMBERED,
    RESTORE_LOG,
)
from tillhouse.quality import feed, reconcile
from tillhouse.quality.checks import audit
from tillhouse.restore import by_id, by_name, clearing, recovery
from tillhouse.restore.log import latest_restores
from tillhouse.session import build_session
from tillhouse.sources import extracts
from tillhouse.sources.branches import BranchFolders, SingleBranchSource
from tillhouse.sources.locations import (
    open_databases,
    open_source,
    open_store,
    open_target,
)
from tillhouse.sources.parquet import DataFolder
from tillhouse.storage import layers
from tillhouse.storage.store import TableStore
from tillhouse.streaming import facts, health, pairing, products, totals
from tillhouse.warehouse import articles, closing, load, mart, purge

MAX_DISPLAY_ROWS = 50

# Maps each stream name to its start function and the inbox tables it reads.
STREAMS = {
    "facts": (facts.stream_facts, [SALE_FEED]),
    "totals": (totals.stream_sale_totals, [SALE_FEED]),
    "health": (health.stream_feed_health, [SALE_FEED]),
    "products": (products.stream_products, [PRODUCT_DELTA]),
    "pairs": (pairing.stream_pairs, [BRANCH_SALE, BRANCH_SALE_ITEM]),
}

# All tables that the commands can write.
STORED_TABLES = (
    *(table for layer in LAYERS.values() for table in layer),
    *(
        table
        for export in extracts.EXPORTS
        for table in (export.accepted, export.quarantine)
    ),
    MERGE_LOG,
    RENUMBERED,
    purge.REFUSED_PRODUCTS,
    *articles.ARTICLE_TABLES,
    corrections.LEDGER,
    corrections.RESTATED_WEEKS,
    feed.FEED_ACCEPTED,
    feed.FEED_QUARANTINE,
    totals.SALE_TOTALS,
    health.FEED_HEALTH,
    products.CURRENT_PRODUCT,
    pairing.PAIRED_LINES,
    pairing.PENDING_LINES,
    pairing.KNOWN_HEADERS,
)

# Parsers for query settings, keyed by the parameter's type annotation.
PARSERS = {
    str: str,
    date: date.fromisoformat,
    datetime: lambda text: datetime.fromisoformat(text).replace(tzinfo=timezone.utc),
    Period: lambda text: Period(*map(date.fromisoformat, text.split(".."))),
}

ARGUMENTS = {
    "source": {
        "help": "a data folder, a folder of branch folders, or a .json of connections"
    },
    "warehouse": {"help": "the folder of the warehouse and its mart"},
    "store": {
        "help": "the folder of a warehouse, of one branch or of a job's own tables"
    },
    "target": {"help": "the branch's folder, or a .json of connections"},
    "folders": {"help": "the folder that receives one subfolder per branch"},
    "databases": {"help": "a .json of connections"},
    "archive": {"help": "the folder that keeps the rows of closed branches"},
    "inbox": {"help": "the data folder in which files keep arriving"},
    "data": {"help": "a data folder, with one <table>.parquet per input table"},
    "branch": {"help": "the branch's code"},
    "start": {"type": date.fromisoformat, "help": "the first day, YYYY-MM-DD"},
    "end": {"type": date.fromisoformat, "help": "the last day, included"},
    "before": {
        "type": PARSERS[datetime],
        "help": "records modified before this UTC time are old",
    },
    "layer": {"choices": list(LAYERS)},
    "stream": {"choices": list(STREAMS)},
    "query": {
        "choices": sorted(discover_queries()),
        "metavar": "query",
        "help": "one of %(choices)s",
    },
    "statement": {"help": "Spark SQL over the store's tables"},
    "--first-branches": {
        "nargs": "+",
        "default": (),
        "help": "codes that get the lowest keys",
    },
    "--categories": {
        "nargs": "+",
        "default": (),
        "help": "names of categories to delete",
    },
    "--match": {
        "choices": [match.value for match in load.Match],
        "default": "sale-product",
    },
    "--edges": {"choices": [policy.value for policy in mart.Edges], "default": "clip"},
    "--force": {"action": "store_true", "help": "add to a branch that is not empty"},
    "--ignore-spaces": {
        "action": "store_true",
        "help": "match names apart from white space",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--files-per-batch": {
        "type": int,
        "help": "work through a backlog in batches of this size",
    },
    "--set": {
        "nargs": "+",
        "default": (),
        "metavar": "NAME=VALUE",
        "help": "replace a query's default branch, date, UTC time or period (START..END)",
    },
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing the first"
    },
}


def create_tables(spark: SparkSession, args: Namespace) -> None:
    """Create a layer's tables if they do not already exist."""
    layers.create_tables(args.layer, TableStore(spark, args.store))


def provision(spark: SparkSession, args: Namespace) -> None:
    """Create any missing tables in each branch database."""
    for database in open_databases(spark, args.databases).values():
        database.create_tables()


def full_load(spark: SparkSession, args: Namespace) -> None:
    """Load all branches into an empty warehouse."""
    source = open_source(spark, args.source)
    warehouse = TableStore(spark, args.warehouse)
    print(load.full_load(source, warehouse, args.first_branches))


def incremental_load(spark: SparkSession, args: Namespace) -> None:
    """Insert source rows that are not yet in the warehouse."""
    source = open_source(spark, args.source)
    warehouse = TableStore(spark, args.warehouse)
    print(load.incremental_load(source, warehouse, load.Match(args.match)))


def stepwise_load(spark: SparkSession, args: Namespace) -> None:
    """Load one branch at a time; rerun to resume after an interruption."""
    source = open_source(spark, args.source)
    warehouse = TableStore(spark, args.warehouse)
    for branch_code, new_facts in load.load_by_branch(
        source, warehouse, args.first_branches
    ):
        print(f"{branch_code}: {new_facts} new facts")


def apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest customer and product changes into their dimensions."""
    data = DataFolder(spark, args.data, verify=True)
    warehouse = open_store(spark, args.warehouse)
    deltas = {
        DIM_CUSTOMER: data.read(CUSTOMER_DELTA),
        DIM_PRODUCT: data.read(PRODUCT_DELTA),
    }
    _print_counts(
        "changed", {dim: upsert_members(warehouse, dim, deltas[dim]) for dim in deltas}
    )


def gate_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate and deduplicate the sale feed, quarantining rejected lines."""
    data = DataFolder(spark, args.data, verify=True)
    store = TableStore(spark, args.store)
    feed.gate_feed(store, *map(data.read, (SALE_FEED, BRANCH_CUSTOMER, BRANCH_PRODUCT)))
    return feed.read_validation_results(store).groupBy("status").count()


def post_corrections(spark: SparkSession, args: Namespace) -> None:
    """Post feed corrections to the ledger and restate the affected weeks."""
    feed_df = DataFolder(spark, args.data, verify=True).read(SALE_FEED)
    posted_count = corrections.post_corrections(
        open_store(spark, args.warehouse), feed_df
    )
    print(f"{posted_count} new entries")


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Parse exported product and sale lines, quarantining malformed records."""
    data = DataFolder(spark, args.data, verify=True)
    store = TableStore(spark, args.store)
    for export in extracts.EXPORTS:
        extracts.ingest(store, data.read(RAW_EXTRACT), export)
        tables = export.accepted, export.quarantine
        _print_counts(
            "stored", {table: store.snapshot().row_count(table) for table in tables}
        )


def refresh_mart(spark: SparkSession, args: Namespace) -> None:
    """Recompute the weekly mart for a period."""
    mart.refresh_mart(
        open_store(spark, args.warehouse), _parse_period(args), mart.Edges(args.edges)
    )


def article_mart(spark: SparkSession, args: Namespace) -> None:
    """Consolidate products from all branches into articles and compute weekly totals."""
    source = open_source(spark, args.source)
    store = TableStore(spark, args.store)
    _print_counts("stored", articles.build_article_mart(source, store))


def stale_weeks(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the weeks that are stale or missing in the mart."""
    snapshot = open_store(spark, args.warehouse).snapshot()
    return reconcile.stale_weeks(open_source(spark, args.source), snapshot)


def nightly(spark: SparkSession, args: Namespace) -> None:
    """Load all new sale lines and recompute the affected weeks."""
    print(
        mart.nightly_refresh(
            open_source(spark, args.source), TableStore(spark, args.warehouse)
        )
    )


def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore a branch for a period, preserving its original IDs."""
    warehouse = open_store(spark, args.warehouse)
    target = open_target(spark, args.target, args.branch)
    restored = by_id.restore_branch(
        warehouse, target, args.branch, _parse_period(args), args.force
    )
    _print_counts("inserted", restored.entry.inserted)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Restore a branch for a period, matching records by name."""
    warehouse = open_store(spark, args.warehouse)
    target = open_target(spark, args.target, args.branch)
    merged = by_name.merge_branch(
        warehouse, target, args.branch, _parse_period(args), args.ignore_spaces
    )
    _print_counts("inserted", merged.inserted)


def recover(spark: SparkSession, args: Namespace) -> None:
    """Restore the full history of every branch; rerun to resume after an interruption."""
    recovery.recover_chain(
        open_store(spark, args.warehouse), BranchFolders(spark, args.folders)
    )


def drill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a disaster recovery drill on a scratch copy of a branch."""
    branch_source = SingleBranchSource(open_source(spark, args.source), args.branch)
    warehouse = open_store(spark, args.warehouse)
    return recovery.run_recovery_drill(
        warehouse, branch_source, args.branch, _parse_period(args)
    )


def restore_log(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the latest entries in the restore audit log."""
    return latest_restores(open_store(spark, args.warehouse).read(RESTORE_LOG))


def delete_sales(spark: SparkSession, args: Namespace) -> None:
    """Delete a stored branch's sales and sale lines for a period."""
    _print_counts(
        "deleted",
        clearing.delete_sales(open_store(spark, args.store), _parse_period(args)),
    )


def clear(spark: SparkSession, args: Namespace) -> None:
    """Delete all rows from a branch's six tables."""
    open_target(spark, args.target, args.branch, must_exist=True).clear()


def purge_records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Purge a stored branch's expired records and list those that are still referenced."""
    outcomes_df = purge.purge_old_records(open_store(spark, args.store), args.before)
    return outcomes_df.filter("outcome = 'refused'")


def retire_products(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete expired products, named categories and their links; list products with fact rows."""
    source = open_source(spark, args.source)
    return purge.retire_from_catalogue(
        open_store(spark, args.warehouse),
        source.read(BRANCH_PRODUCT).filter(col("modifieddate") < args.before),
        source.read(BRANCH_CATEGORY).filter(
            col("category_name").isin(*args.categories)
        ),
    )


def retire_branch(spark: SparkSession, args: Namespace) -> None:
    """Move all rows of a closed branch to an archive."""
    warehouse = open_store(spark, args.warehouse)
    archive = TableStore(spark, args.archive)
    _print_counts("archived", closing.retire_branch(warehouse, archive, args.branch))


def check(spark: SparkSession, args: Namespace) -> None:
    """Fail if a layer's stored rows violate any declared constraint."""
    violations = audit(
        open_store(spark, args.store).snapshot(), LAYERS[args.layer]
    ).collect()
    if violations:
        raise ConstraintViolation(violations)
    print("all constraints hold")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small data folders and list the folders that are no longer referenced."""
    store = open_store(spark, args.store)
    layers.compact_tables(store, layers.existing_tables(store, STORED_TABLES))
    print(*layers.find_unreferenced_folders(store), sep="\n")


def stream(spark: SparkSession, args: Namespace) -> None:
    """Process the files that have arrived in an inbox since the last run."""
    start_stream, tables = STREAMS[args.stream]
    inbox = DataFolder(spark, args.inbox)
    streams = [inbox.read_stream(table, args.files_per_batch) for table in tables]
    start_stream(*streams, TableStore(spark, args.store), args.every).awaitTermination()


def retry_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Load quarantined feed lines whose customer and product now exist."""
    warehouse = open_store(spark, args.warehouse)
    print(f"{facts.retry_quarantined(warehouse)} new facts")
    mart.refresh_mart_incrementally(warehouse)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the tables of a store with SQL."""
    store = open_store(spark, args.store)
    layers.register_views(store, layers.existing_tables(store, STORED_TABLES))
    return spark.sql(args.statement)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in report, check or model on a data folder."""
    query_fn = discover_queries()[args.query]
    param_types = {
        name: p.annotation
        for name, p in list(signature(query_fn).parameters.items())[2:]
    }
    overrides = dict(setting.partition("=")[::2] for setting in args.set)
    if not overrides.keys() <= param_types.keys():
        raise TillhouseError(
            f"{args.query} takes: {', '.join(param_types) or 'no settings'}"
        )
    try:
        settings = {
            name: PARSERS[param_types[name]](text) for name, text in overrides.items()
        }
    except (TypeError, ValueError) as error:
        raise TillhouseError(
            f"cannot read the settings {' '.join(args.set)}"
        ) from error
    return query_fn(spark, args.data, **settings)


# Maps each command handler to the ARGUMENTS keys it accepts.
COMMANDS: dict[Callable[[SparkSession, Namespace], DataFrame | None], str] = {
    create_tables: "layer store",
    provision: "databases",
    full_load: "source warehouse --first-branches",
    incremental_load: "source warehouse --match",
    stepwise_load: "source warehouse --first-branches",
    apply_changes: "data warehouse",
    gate_feed: "data store",
    post_corrections: "data warehouse",
    ingest: "data store",
    refresh_mart: "warehouse start end --edges",
    article_mart: "source store",
    stale_weeks: "source warehouse --output",
    nightly: "source warehouse",
    restore: "warehouse target branch start end --force",
    merge: "warehouse target branch start end --ignore-spaces",
    recover: "warehouse folders",
    drill: "source warehouse branch start end",
    restore_log: "warehouse",
    delete_sales: "store start end",
    clear: "target branch",
    purge_records: "store before --output",
    retire_products: "source warehouse before --categories --output",
    retire_branch: "warehouse archive branch",
    check: "layer store",
    compact: "store",
    stream: "stream inbox store --every --files-per-batch",
    retry_quarantine: "warehouse",
    sql: "store statement --output",
    query: "query data --set --output",
}


def build_parser() -> ArgumentParser:
    """Build a parser with a subcommand per ``COMMANDS`` handler, using its name and docstring."""
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, output=None)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 0 on success, 1 if the job was rejected."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        result = args.run(build_session(), args)
    except (TillhouseError, AnalysisException) as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 1
    if args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _parse_period(args: Namespace) -> Period:
    return Period(args.start, args.end)


def _print_counts(action: str, counts: dict[Table, int]) -> None:
    print(
        f"{action}:",
        ", ".join(f"{table.name}={count}" for table, count in counts.items()),
    )
