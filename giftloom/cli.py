"""The command line: ``python -m giftloom <command> ...``.

Every command prints its status as JSON, one line per stage, and exits with 1 if a stage failed.
"""

import argparse
import json
import traceback
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from giftloom.models.tuning import FULL_GRID, Grid
from giftloom.operators.offers import OfferOptions
from giftloom.plans import (
    candidates,
    comparison,
    daily,
    prediction,
    purchases,
    training,
    upkeep,
)
from giftloom.plans.workspace import JobStatus, Workspace
from giftloom.queries.index import get_all_queries
from giftloom.runtime import build_session
from giftloom.sources.event_exports import stream_exports
from giftloom.sources.folders import Folder
from giftloom.sources.inputs import Inputs
from giftloom.sources.reports import EVENT_NAME, format_path_timestamp
from giftloom.streaming.activity import RollingActiveCounts
from giftloom.streaming.audience import LiveCandidates, LiveLedger, LivePayers
from giftloom.streaming.feeds import backfill, read_live_feeds
from giftloom.streaming.job import StreamJob
from giftloom.streaming.landing import EventLanding, ExportLoader
from giftloom.streaming.offers import OfferPayments, OfferTriggers
from giftloom.streaming.purchases import LiveMatrix

MODELS = {"promoted": prediction.promoted_model, "supplied": prediction.supplied_model}

STREAMS: dict[str, Callable[[Folder, Inputs, datetime], StreamJob]] = {
    "landing": lambda folder, inputs, as_of: EventLanding(folder),
    "matrix": lambda folder, inputs, as_of: LiveMatrix(
        folder, purchases.read_catalogue(inputs)
    ),
    "payers": lambda folder, inputs, as_of: LivePayers(folder),
    "active": lambda folder, inputs, as_of: RollingActiveCounts(folder),
    "candidates": lambda folder, inputs, as_of: LiveCandidates(
        folder / format_path_timestamp(as_of),
        inputs["players"],
        inputs.or_empty("cooldown_ledger"),
        as_of,
    ),
    "ledger": lambda folder, inputs, as_of: LiveLedger(
        folder / format_path_timestamp(as_of),
        inputs["players"],
        inputs.or_empty("cooldown_ledger"),
        as_of,
    ),
    "triggers": lambda folder, inputs, as_of: OfferTriggers(folder, inputs["players"]),
    "payments": lambda folder, inputs, as_of: OfferPayments(folder),
}


def _train(args: Namespace, inputs: Inputs, workspace: Workspace) -> list[JobStatus]:
    """Tune, fit, store and promote a model."""
    grid = Grid(*[getattr(args, name) for name in Grid._fields])
    return [
        training.train(
            inputs, workspace, grid, args.seed, args.strict, args.without_excluded
        )
    ]


def _update(args: Namespace, inputs: Inputs, workspace: Workspace) -> list[JobStatus]:
    """Bring the promoted model up to date without tuning: add new players, train on, and promote."""
    return [training.update(inputs, workspace, args.iterations)]


def _promote(args: Namespace, inputs: Inputs, workspace: Workspace) -> list[JobStatus]:
    """Make a stored version the one in use, or roll back to it."""
    return [training.promote(workspace, args.version)]


def _draft(args: Namespace, inputs: Inputs, workspace: Workspace) -> list[JobStatus]:
    """Draft a catalogue that also gives a class to the unlisted goods that players buy."""
    proposals, path = upkeep.draft_catalogue(inputs, workspace)
    return [JobStatus("draft", succeeded=True, rows=proposals.count(), location=path)]


def _compare(args: Namespace, inputs: Inputs, workspace: Workspace) -> list[JobStatus]:
    """Train every algorithm on the purchases before a day, and judge it on those from that day on."""
    results = comparison.compare_algorithms(
        comparison.backtest_of(inputs, args.cutoff), workspace, args.seed
    )
    return [
        JobStatus(
            row.algorithm,
            succeeded=True,
            rows=row.accounts,
            detail=f"precision {row.precision_at_3}",
        )
        for row in results.collect()
    ]


def _candidates(
    args: Namespace, inputs: Inputs, workspace: Workspace
) -> list[JobStatus]:
    """Refresh the ledger and list the players who may get an offer."""
    return [candidates.build_candidates(inputs, workspace, args.as_of)]


def _predict(args: Namespace, inputs: Inputs, workspace: Workspace) -> list[JobStatus]:
    """Offer gifts to the accounts in score_requests."""
    accounts = inputs["score_requests"]
    options = OfferOptions(args.seed, args.experiment, args.strict)
    return [
        prediction.predict(inputs, workspace, accounts, args.as_of, args.model, options)
    ]


def _daily(args: Namespace, inputs: Inputs, workspace: Workspace) -> list[JobStatus]:
    """Run or resume one day: candidates, offers, report and ledger."""
    options = OfferOptions(args.seed, args.experiment, args.strict)
    return list(daily.run_day(inputs, workspace, args.as_of, args.model, options))


def _replay(args: Namespace, inputs: Inputs, workspace: Workspace) -> list[JobStatus]:
    """Work out the offers of a range of past days."""
    offers = daily.replay_days(
        inputs, workspace, args.first_day, args.last_day, model=args.model
    )
    return [JobStatus("replay", succeeded=True, rows=offers.count())]


def _ingest(args: Namespace, inputs: Inputs, workspace: Workspace) -> list[JobStatus]:
    """Load the CSV exports that have not been loaded yet."""
    loader = ExportLoader(workspace.folder / "ingest")
    events = loader.catch_up(stream_exports(workspace.spark, args.exports))
    return [
        JobStatus(
            "ingest",
            True,
            events.count(),
            f"{loader.bad_lines.read().count()} lines set aside",
        )
    ]


def _export(args: Namespace, inputs: Inputs, workspace: Workspace) -> list[JobStatus]:
    """Write the matrix as wide CSV, the ratings as a sparse matrix, or the ledger as JSON."""
    if args.what == "wide":
        path = purchases.export_wide(purchases.load_purchase_matrix(inputs), workspace)
    elif args.what == "sparse":
        purchases.export_sparse(purchases.rated_matrix(inputs), workspace)
        path = purchases.sparse_export_log(workspace).latest().path
    else:
        path = upkeep.export_ledger(workspace)
    return [JobStatus(f"export {args.what}", succeeded=True, location=path)]


def _stream(args: Namespace, inputs: Inputs, workspace: Workspace) -> list[JobStatus]:
    """Keep a table current from the folders of game_events and offer_log."""
    job = STREAMS[args.job](workspace.folder / "live" / args.job, inputs, args.as_of)
    job.start(*read_live_feeds(job, inputs), every=args.every).awaitTermination()
    return [JobStatus(f"stream {args.job}", succeeded=True, rows=job.read().count())]


def _backfill(args: Namespace, inputs: Inputs, workspace: Workspace) -> list[JobStatus]:
    """Run a streaming job over the stored history, in slices."""
    job = STREAMS[args.job](
        workspace.folder / "backfill" / args.job, inputs, args.as_of
    )
    return [
        JobStatus(
            f"backfill {args.job}",
            succeeded=True,
            rows=backfill(job, inputs, args.slices).count(),
        )
    ]


def _query(args: Namespace, inputs: Inputs, workspace: Workspace) -> list[JobStatus]:
    """Run one of the queries on the tables in the data folder, and store its result under queries/NAME."""
    if inputs.locations or inputs.matrix:
        return [
            JobStatus(
                args.name,
                succeeded=False,
                detail="a query reads all of its tables from --data",
            )
        ]
    stored = workspace.save(
        f"queries/{args.name}",
        get_all_queries()[args.name](inputs.spark, inputs.folder),
    )
    return [JobStatus(args.name, succeeded=True, rows=stored.count())]


def _model(name: str) -> prediction.ModelSource:
    return MODELS.get(name) or prediction.stored_model_source(int(name))


def _build_option_parser(*flags: str, **settings) -> ArgumentParser:
    """A parser of one option, for the commands that share it to inherit from."""
    parser = ArgumentParser(add_help=False)
    parser.add_argument(*flags, **settings)
    return parser


def _build_parser() -> ArgumentParser:
    now = datetime.now().replace(microsecond=0)
    places = [
        _build_option_parser(
            "--workspace", required=True, help="folder for results and state"
        ),
        _build_option_parser(
            "--data",
            default=".",
            help="folder that holds the input tables as NAME.parquet",
        ),
        _build_option_parser(
            "--table",
            action="append",
            default=[],
            metavar="NAME=PATH",
            help="a table elsewhere",
        ),
        _build_option_parser(
            "--matrix",
            help="a wide CSV matrix, or the one that 'stream matrix' keeps, to use over the log",
        ),
    ]
    as_of = _build_option_parser(
        "--as-of",
        type=datetime.fromisoformat,
        default=now,
        help="local time; now by default",
    )
    seed = _build_option_parser(
        "--seed", type=int, default=0, help="fixes all random draws"
    )
    strict = _build_option_parser(
        "--strict",
        action="store_true",
        help="fail on bad data instead of working around it",
    )
    model = _build_option_parser(
        "--model",
        type=_model,
        default="promoted",
        help="promoted, supplied, or a stored version",
    )
    experiment = _build_option_parser(
        "--experiment", action="store_true", help="split the offers into groups A and B"
    )
    event_name = _build_option_parser(
        "--event-name",
        default=argparse.SUPPRESS,
        help="the name under which reports are tracked",
    )
    output = _build_option_parser(
        "--output", default=argparse.SUPPRESS, help="folder for candidates and reports"
    )
    stream_job = _build_option_parser("job", choices=STREAMS)

    parser = ArgumentParser(
        prog="giftloom", description="Gift recommendations on Spark."
    )
    parser.set_defaults(event_name=EVENT_NAME, output=None)
    commands = parser.add_subparsers(required=True)

    def command(run: Callable, *options: ArgumentParser) -> ArgumentParser:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        sub = commands.add_parser(
            name, help=purpose, description=purpose, parents=[*places, *options]
        )
        sub.set_defaults(run=run, command=name)
        return sub

    train = command(_train, seed, strict)
    train.add_argument(
        "--without-excluded",
        action="store_true",
        help="do not learn from the withheld classes",
    )
    for name, values in FULL_GRID._asdict().items():
        kind = int if name in ("factors", "iterations") else float
        train.add_argument(
            f"--{name.replace('_', '-')}",
            type=kind,
            nargs="+",
            default=values,
            help="values to try",
        )
    command(_update).add_argument(
        "--iterations", type=int, default=10, help="0 only adds the new players"
    )
    command(_promote).add_argument("version", type=int)
    command(_draft)
    command(_compare, seed).add_argument(
        "--cutoff", type=date.fromisoformat, required=True
    )
    command(_candidates, as_of, output)
    command(_predict, as_of, output, seed, strict, model, experiment, event_name)
    command(_daily, as_of, output, seed, strict, model, experiment, event_name)
    replay = command(_replay, model)
    replay.add_argument("--first-day", type=date.fromisoformat, required=True)
    replay.add_argument("--last-day", type=date.fromisoformat, required=True)
    command(_ingest).add_argument(
        "--exports", required=True, help="folder into which the CSV exports arrive"
    )
    command(_export).add_argument("what", choices=["wide", "sparse", "ledger"])
    every = "an interval such as '5 minutes'; without it the job stops when it has caught up"
    command(_stream, stream_job, as_of).add_argument("--every", help=every)
    command(_backfill, stream_job, as_of).add_argument("--slices", type=int, default=3)
    command(_query).add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(arguments)
    spark = build_session()
    inputs = Inputs(
        spark,
        args.data,
        dict(location.split("=", 1) for location in args.table),
        args.matrix,
    )
    try:
        statuses = args.run(
            args, inputs, Workspace(spark, args.workspace, args.event_name, args.output)
        )
    except Exception as error:
        traceback.print_exc()
        statuses = [JobStatus.of_error(args.command, error)]
    for status in statuses:
        print(json.dumps(status._asdict(), ensure_ascii=False))
    return 0 if all(status.succeeded for status in statuses) else 1
