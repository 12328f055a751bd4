"""Command-line interface: `python -m marginflow <command>`."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from marginflow.catalogue import QUERIES
from marginflow.functions.periods import (
    FIRST_PERIOD,
    LAST_PERIOD,
    InvalidPeriodError,
    PeriodRange,
)
from marginflow.operators.quality import DataQualityError
from marginflow.plans.close import run_close
from marginflow.plans.jobs import JOBS, LONG_STATEMENT, build_long_statement_job
from marginflow.plans.maintenance import cost_history, feeds, tasks
from marginflow.plans.reporting.long_form import ALL_ITEMS, FACT_ITEMS
from marginflow.session import build_session
from marginflow.sources.inputs import Inputs
from marginflow.sources.warehouse import ENVIRONMENTS, MissingTableError, Warehouse
from marginflow.streaming import alerts, conditions, flash_report, layers, ledger

# Maps each stream to its start function and the input tables whose directories it monitors.
STREAMS = {
    "layers": (layers.start, ["copa_items"]),
    "ledger": (ledger.start, ["gl_header", "gl_items"]),
    "conditions": (conditions.start, ["billing_conditions", "billing_items"]),
    "flash_report": (flash_report.start, ["copa_items"]),
    "alerts": (alerts.start, ["copa_items"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command.

    Invalid periods, failed data quality checks and missing tables exit with a message and status 1.
    """
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("marginflow").setLevel(logging.INFO)
    try:
        options.run(options)
    except (InvalidPeriodError, DataQualityError, MissingTableError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_inputs(options: Namespace) -> Inputs:
    return Inputs(build_session(), options.source)


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse.of_environment(
        build_session(), options.target, options.environment
    )


def _run_close(options: Namespace) -> None:
    period_args = (options.start, options.end, options.as_of)
    inputs = _build_inputs(options)
    warehouse = _warehouse(options)
    totals = run_close(inputs, warehouse, *period_args, options.refuse_cost_overlaps)
    for table, period, n_rows, control_total in totals.orderBy(
        "table_name", "fisc_per"
    ).collect():
        print(f"{table:32}{period:10}{n_rows:16,} rows{control_total:24,.2f}")


def _run_job(options: Namespace) -> None:
    period_args = (options.start, options.end, options.as_of)
    job = JOBS[options.name]
    if job is LONG_STATEMENT and options.items:
        job = build_long_statement_job(
            ALL_ITEMS if "all" in options.items else options.items
        )
    job.run(_build_inputs(options), _warehouse(options), *period_args)


def _run_stream(options: Namespace) -> None:
    inputs = _build_inputs(options)
    start, tables = STREAMS[options.name]
    if start is flash_report.start:
        start = partial(start, materials=inputs.materials)
    start(
        _warehouse(options), *map(inputs.path, tables), every=options.every
    ).awaitTermination()


def _run_maintenance(
    task: Callable[[Inputs, Warehouse], None], options: Namespace
) -> None:
    task(
        _build_inputs(options).over(PeriodRange(options.start, options.end)),
        _warehouse(options),
    )


def _number_conditions(options: Namespace) -> None:
    tasks.number_conditions(_build_inputs(options), _warehouse(options))


def _merge_uploads(options: Namespace) -> None:
    tasks.merge_uploads(_build_inputs(options), _warehouse(options), options.batch_id)


def _load_feeds(options: Namespace) -> None:
    feeds.load_files(_warehouse(options), options.files, options.batch_id)


def _merge_costs(options: Namespace) -> None:
    cost_history.upsert_cost_sheets(_warehouse(options), options.files)


def _run_query(options: Namespace) -> None:
    df = QUERIES[options.name](build_session(), options.source)
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _list_queries(_: Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    source = ArgumentParser(add_help=False)
    source.add_argument("--source", required=True, help="folder of the input tables")

    target = ArgumentParser(add_help=False)
    target.add_argument(
        "--target", required=True, help="folder that holds the environments"
    )
    target.add_argument("--environment", choices=ENVIRONMENTS, default="dev")

    periods = ArgumentParser(add_help=False)
    periods.add_argument("--start", help="first period, as YYYYPPP")
    periods.add_argument("--end", help="last period, as YYYYPPP")
    periods.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="without a range, run for the period of this day (default: today)",
    )

    bounds = ArgumentParser(add_help=False)
    bounds.add_argument(
        "--start", default=FIRST_PERIOD, help="first period (default: all)"
    )
    bounds.add_argument("--end", default=LAST_PERIOD, help="last period (default: all)")

    files = ArgumentParser(add_help=False)
    files.add_argument(
        "--files", required=True, help="comma-separated file, or a folder of them"
    )

    batch = ArgumentParser(add_help=False)
    batch.add_argument(
        "--batch-id", type=int, required=True, help="the same id replaces a batch"
    )

    parser = ArgumentParser(prog="marginflow", description="Margin analytics on Spark.")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, parents: list[ArgumentParser], help_text: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=help_text)
        subparser.set_defaults(run=handler)
        return subparser

    close = add_command(
        "close",
        _run_close,
        [source, target, periods],
        "publish all tables of the close",
    )
    close.add_argument(
        "--refuse-cost-overlaps",
        action="store_true",
        help="stop before any write if a sold material has several valid standard costs",
    )

    job = add_command("job", _run_job, [source, target, periods], "publish one table")
    job.add_argument("name", choices=JOBS)
    job.add_argument(
        "--items",
        nargs="+",
        choices=["all", *FACT_ITEMS],
        metavar="MEASURE",
        help="for pnl_long: the measures of the fact to publish, or 'all'",
    )

    stream = add_command(
        "stream", _run_stream, [source, target], "process new files of the input tables"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    add_command(
        "number-conditions",
        _number_conditions,
        [source, target],
        "key the price conditions",
    )
    add_command(
        "load-feeds", _load_feeds, [files, target, batch], "load uploaded finance files"
    )
    add_command(
        "merge-uploads",
        _merge_uploads,
        [source, target, batch],
        "keep the latest uploads",
    )
    add_command(
        "merge-costs",
        _merge_costs,
        [files, target],
        "add cost sheets to the cost history",
    )
    for name, task, help_text in (
        (
            "update-register",
            tasks.update_register,
            "merge equipment lists into the register",
        ),
        ("store-totals", tasks.store_totals, "store each customer's billed totals"),
        (
            "restate-totals",
            tasks.restate_totals,
            "rebuild the stored totals that got late rows",
        ),
    ):
        add_command(
            name, partial(_run_maintenance, task), [source, target, bounds], help_text
        )

    query = add_command(
        "query", _run_query, [source], "work out one result from the input tables"
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument(
        "--output", help="new folder for the result; else its first rows are shown"
    )

    add_command("list", _list_queries, [], "show all queries")
    return parser
