"""Command-line interface. Run ``python -m laneledger`` or ``spark-submit __main__.py``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from laneledger.jobs import additions, corrections, refresh, reporting
from laneledger.jobs.load import LoadRejected
from laneledger.operators.quality import resolve_expected_failures
from laneledger.plans.catalog import JOBS, REPORTS
from laneledger.plans.live import LIVE_TABLES, start_live_table
from laneledger.plans.predictions import CUTOFF, MODELS
from laneledger.session import build_session
from laneledger.sources.store import MissingTableError, Store


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("laneledger").setLevel(logging.INFO)
    try:
        args.run(args)
    except (LoadRejected, MissingTableError, FileNotFoundError) as error:
        print(f"Nothing was published: {error}", file=sys.stderr)
        return 1
    return 0


def _run_list(_: argparse.Namespace) -> None:
    for name, report in REPORTS.items():
        print(f"{name:28}{inspect.getdoc(report).splitlines()[0]}")


def _run_report(args: argparse.Namespace) -> None:
    _output_result(REPORTS[args.name](_get_session(args), args.data_dir), args)


def _run_publish(args: argparse.Namespace) -> None:
    _output_result(JOBS[args.name](_get_session(args), args.data_dir, args.store), args)


def _run_refresh(args: argparse.Namespace) -> None:
    published = refresh.full_refresh(
        _get_session(args),
        args.source,
        args.store,
        expected_failures=dict(args.expect),
        line_breaks=args.line_breaks,
        until=args.until,
    )
    if args.until == refresh.STAGES[-1]:
        published.read("dq_report").show(truncate=False)
        refresh.control_totals(published).show(truncate=False)


def _run_rerun(args: argparse.Namespace) -> None:
    stages = (args.first, args.until)
    expected = dict(args.expect)
    refresh.rerun_stages(
        _get_session(args), args.store, *stages, expected_failures=expected
    )


def _run_correct(args: argparse.Namespace) -> None:
    with Store(_get_session(args), args.store).transaction() as tx:
        applied_updates = corrections.merge_updates(
            tx, tx.spark.read.parquet(args.rows)
        )
    _output_result(applied_updates, args)


def _run_append(args: argparse.Namespace) -> None:
    store = Store(_get_session(args), args.store)
    with store.transaction() as tx:
        verdicts = additions.append_drops(tx, tx.spark.read.parquet(args.rows))
    store.publish_as_files(reporting.MART_TABLES)
    _output_result(verdicts, args)


def _run_train(args: argparse.Namespace) -> None:
    train = REPORTS[args.name]
    _output_result(
        train(_get_session(args), args.data_dir, args.cutoff, args.store), args
    )


def _run_score(args: argparse.Namespace) -> None:
    spark = _get_session(args)
    model = MODELS[args.name].published_in(Store(spark, args.store))
    input_df = spark.read.parquet(args.rows)
    _output_result(model.score(input_df, *input_df.columns), args)


def _run_dashboard(args: argparse.Namespace) -> None:
    with Store(_get_session(args), args.store).transaction() as tx:
        metrics = reporting.refresh_dashboard(tx, tx.read(reporting.LIFECYCLE_TABLE))
    _output_result(metrics, args)


def _run_stream(args: argparse.Namespace) -> None:
    paths = args.feed_dir, args.data_dir, args.store
    start_live_table(
        _get_session(args), args.name, *paths, args.every
    ).awaitTermination()


def _run_sql(args: argparse.Namespace) -> None:
    spark = _get_session(args)
    Store(spark, args.store).register_views()
    _output_result(spark.sql(args.query), args)


def _get_session(args: argparse.Namespace) -> SparkSession:
    return build_session(local_cores=args.local_cores)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _parse_expectation(text: str) -> tuple[str, int]:
    rule, _, count = text.partition("=")
    return rule, resolve_expected_failures({rule: int(count)})[rule]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="laneledger", description="Order-to-delivery analytics."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, with so many cores"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", metavar="PATH", help="write all rows as Parquet to a new path"
    )
    output.add_argument(
        "--show", type=int, default=40, metavar="N", help="otherwise print N rows"
    )

    commands.add_parser("list", help="list the named reports").set_defaults(
        run=_run_list
    )

    report = commands.add_parser("report", parents=[output], help="run a named report")
    report.add_argument("name", choices=REPORTS, metavar="name")
    report.add_argument("data_dir", help="a folder of Parquet tables")
    report.set_defaults(run=_run_report)

    publish = commands.add_parser(
        "publish", parents=[output], help="run a job on Parquet tables"
    )
    publish.add_argument("name", choices=JOBS)
    publish.add_argument("data_dir", help="a folder of Parquet tables")
    publish.add_argument("store", help="the folder to publish in")
    publish.set_defaults(run=_run_publish)

    stages = argparse.ArgumentParser(add_help=False)
    stages.add_argument(
        "--expect",
        type=_parse_expectation,
        nargs="+",
        default=[],
        metavar="RULE=ROWS",
        help="bad rows that a quality rule is known to find, such as T4=12",
    )
    stages.add_argument(
        "--until",
        choices=refresh.STAGES,
        default=refresh.STAGES[-1],
        help="stop after this stage",
    )

    rebuild = commands.add_parser(
        "refresh", parents=[stages], help="rebuild from CSV, or resume"
    )
    rebuild.add_argument("source", help="the folder that holds the six extracts")
    rebuild.add_argument("store", help="the folder to publish in")
    rebuild.add_argument(
        "--line-breaks",
        action="store_true",
        help="quoted text may hold line breaks, so each file has to be read by one task",
    )
    rebuild.set_defaults(run=_run_refresh)

    rerun = commands.add_parser(
        "rerun", parents=[stages], help="refresh from the stored tables"
    )
    rerun.add_argument("store")
    rerun.add_argument(
        "--from", dest="first", choices=refresh.STAGES[1:], default="lifecycle"
    )
    rerun.set_defaults(run=_run_rerun)

    correct = commands.add_parser(
        "correct", parents=[output], help="merge shipment updates"
    )
    correct.add_argument("store")
    correct.add_argument("rows", help="Parquet rows of shipment_updates")
    correct.set_defaults(run=_run_correct)

    append = commands.add_parser(
        "append", parents=[output], help="add accepted drops to the KPIs"
    )
    append.add_argument("store")
    append.add_argument("rows", help="Parquet rows of landing_lines")
    append.set_defaults(run=_run_append)

    train = commands.add_parser(
        "train", parents=[output], help="train a model into a store"
    )
    train.add_argument("name", choices=MODELS)
    train.add_argument("data_dir", help="a folder of Parquet tables")
    train.add_argument("store", help="the folder to keep the model in")
    train.add_argument(
        "--cutoff", type=date.fromisoformat, default=CUTOFF, help="learn up to this"
    )
    train.set_defaults(run=_run_train)

    score = commands.add_parser(
        "score", parents=[output], help="score rows with a stored model"
    )
    score.add_argument("name", choices=MODELS)
    score.add_argument("store")
    score.add_argument(
        "rows", help="Parquet rows with the model's inputs; outcomes aren't needed"
    )
    score.set_defaults(run=_run_score)

    dashboard = commands.add_parser(
        "dashboard", parents=[output], help="refresh the dashboard"
    )
    dashboard.add_argument("store")
    dashboard.set_defaults(run=_run_dashboard)

    stream = commands.add_parser(
        "stream", help="keep a live table current as files arrive"
    )
    stream.add_argument("name", choices=LIVE_TABLES)
    stream.add_argument(
        "feed_dir", help="holds a folder of arriving Parquet files for each feed"
    )
    stream.add_argument(
        "data_dir", help="a folder of Parquet tables, for what isn't streamed"
    )
    stream.add_argument(
        "store", help="the folder to publish in, which no other job writes to"
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and end"
    )
    stream.set_defaults(run=_run_stream)

    sql = commands.add_parser(
        "sql", parents=[output], help="query a store's tables by name"
    )
    sql.add_argument("store")
    sql.add_argument("query")
    sql.set_defaults(run=_run_sql)
    return parser
