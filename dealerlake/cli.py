"""The command line for schedulers. Arguments can also come from a file, one per line, named as ``@file``."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from dealerlake.configuration import COMPANY_SETTINGS, configured_settings
from dealerlake.delivery.changes import deliver_changes
from dealerlake.delivery.client import DeliveryPolicy
from dealerlake.delivery.http_transport import HttpTransport
from dealerlake.delivery.sender import Sender
from dealerlake.extraction.landed_views import LandedViews, view_folder
from dealerlake.gold.feeds import ALL_FEEDS, SALES_CENSUS
from dealerlake.gold.styles import STYLES
from dealerlake.plans.partner_sync import sync_partner
from dealerlake.plans.runs import Run
from dealerlake.session import build_session
from dealerlake.settings import RunSettings
from dealerlake.sources import catalog
from dealerlake.sources.csv_files import ConfigFolder
from dealerlake.sources.database import Database, Since
from dealerlake.sources.lake import Lake
from dealerlake.sources.landing import Landing, RawTables
from dealerlake.sources.pulls import ViewPulls
from dealerlake.streaming.billing import BillingUpsert, SalesCensus
from dealerlake.streaming.changes import ChangeSignals
from dealerlake.streaming.orders import OrderStatus
from dealerlake.streaming.receivables import ReceivableStatus

logger = logging.getLogger(__name__)

RUNS = {
    "daily": Run.daily_masters,
    "delta": Run.transaction_delta,
    "refresh": Run.change_refresh,
    "rebuild": Run.full_rebuild,
}
STREAMS = {
    job.name: job
    for job in (
        BillingUpsert,
        SalesCensus,
        OrderStatus,
        ReceivableStatus,
        ChangeSignals,
    )
}
FEEDS = {feed.name: feed for feed in ALL_FEEDS}
SOURCES = {source.name: source for source in catalog.ERP_TABLES}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dealerlake").setLevel(logging.INFO)
    return args.command(args, Lake(build_session(), args.lake))


def _run(args: argparse.Namespace, lake: Lake) -> int:
    args.run(_prepare_run(args, lake))
    return 0


def _restate(args: argparse.Namespace, lake: Lake) -> int:
    run = _prepare_run(args, lake)
    config_values = configured_settings(run.config)
    if overridden := [
        name
        for name, value in config_values.items()
        if getattr(run.settings, name) != value
    ]:
        raise SystemExit(
            f"The next run would undo this: the arguments overrule the config's {', '.join(overridden)}"
        )
    run.restate()
    return 0


def _land(args: argparse.Namespace, lake: Lake) -> int:
    source = SOURCES[args.source]
    watermark = args.date_column and lake.watermarks.get(source.landed_as)
    since = Since(args.date_column, watermark) if watermark else None
    _build_database(args, lake).land(
        args.view,
        view_folder(args.landing, source),
        args.split_column,
        args.slices,
        since,
    )
    return 0


def _pull(args: argparse.Namespace, lake: Lake) -> int:
    pulls = ViewPulls(
        _build_database(args, lake),
        args.view,
        args.date_column,
        args.landing,
        lake.watermarks,
    )
    pulls.pull(args.split_column, args.slices)
    return 0


def _stream(args: argparse.Namespace, lake: Lake) -> int:
    job = STREAMS[args.job](
        Landing(lake.spark, args.landing),
        lake,
        _resolve_settings(args, _load_config(args, lake)),
    )
    job.start(every=args.every).awaitTermination()
    return 0


def _send(args: argparse.Namespace, lake: Lake) -> int:
    sender, alerts = _build_sender(args, lake)
    feeds = {FEEDS[name]: FEEDS[name].table(lake).read() for name in args.feeds}
    posted_count = deliver_changes(
        sender, feeds, lake.table("delivery", "held"), everything=not args.changes_only
    )
    logger.info("%d records posted", posted_count)
    return 1 if alerts else 0


def _sync(args: argparse.Namespace, lake: Lake) -> int:
    sender, alerts = _build_sender(args, lake)
    for totals in sync_partner(_prepare_run(args, lake), sender):
        logger.info(
            "%s: %d records, %d posted", totals.feed, totals.records, totals.posted
        )
    return 1 if alerts else 0


def _superseded(args: argparse.Namespace, lake: Lake) -> int:
    for folder in lake.superseded():
        print(folder)
    return 0


def _prepare_run(args: argparse.Namespace, lake: Lake) -> Run:
    config = _load_config(args, lake)
    settings = _resolve_settings(args, config)
    landing = (
        LandedViews(lake.spark, args.landing, settings)
        if args.views
        else Landing(lake.spark, args.landing)
    )
    return Run(landing, lake, settings, config)


def _build_database(args: argparse.Namespace, lake: Lake) -> Database:
    return Database(
        lake.spark, args.url, json.loads(args.properties.read_text(encoding="utf-8"))
    )


def _build_sender(args: argparse.Namespace, lake: Lake) -> tuple[Sender, list[str]]:
    """Build a sender and return it with the list that collects its alerts."""
    endpoint_paths = dict(path.split("=", 1) for path in args.path)
    if SALES_CENSUS.name in args.feeds and SALES_CENSUS.endpoint not in endpoint_paths:
        raise SystemExit(
            f"The sales census has a path of its own: give --path {SALES_CENSUS.endpoint}=PATH"
        )
    alerts = []

    def record_alert(message: str) -> None:
        alerts.append(message)
        logger.error(message)

    sender = Sender(
        HttpTransport(args.url, endpoint_paths),
        json.loads(args.credentials.read_text(encoding="utf-8")),
        lake.table("delivery", f"send_log/{args.delivery}"),
        DeliveryPolicy(workers=args.workers),
        alert=record_alert,
    )
    return sender, alerts


def _load_config(args: argparse.Namespace, lake: Lake) -> RawTables:
    return (
        ConfigFolder(lake.spark, args.config)
        if args.config
        else Landing(lake.spark, args.landing)
    )


def _resolve_settings(args: argparse.Namespace, config: RawTables) -> RunSettings:
    """Build the run settings, with CLI arguments taking precedence over config values."""
    overrides = {
        name: getattr(args, name)
        for name in COMPANY_SETTINGS
        if getattr(args, name) is not None
    }
    if args.lost_sale_reason:
        overrides["lost_sale_reasons"] = tuple(sorted(set(args.lost_sale_reason)))
    values = configured_settings(config) | overrides
    if missing := [name for name in COMPANY_SETTINGS if name not in values]:
        raise SystemExit(
            f"Neither the command line nor the config's company list gives {', '.join(missing)}"
        )
    return RunSettings(
        **values,
        run_date=args.run_date or args.loaded_at.date(),
        loaded_at=args.loaded_at,
        drop_deleted_customers=args.drop_deleted_customers,
        take_late_rows=args.take_late_rows,
        feed_style=args.feed_style,
    )


def _build_parser() -> argparse.ArgumentParser:
    lake_options = argparse.ArgumentParser(add_help=False)
    lake_options.add_argument(
        "--lake", required=True, help="folder of the stored tables"
    )

    load_options = argparse.ArgumentParser(add_help=False, parents=[lake_options])
    load_options.add_argument(
        "--landing", required=True, help="folder of the landed extracts"
    )
    load_options.add_argument(
        "--config", help="folder of config CSV files (the landed config tables)"
    )
    for name in COMPANY_SETTINGS:
        load_options.add_argument(
            f"--{name.replace('_', '-')}", help="(from the config's company list)"
        )
    load_options.add_argument(
        "--lost-sale-reason",
        action="append",
        default=[],
        help="a rejection that is a lost sale",
    )
    load_options.add_argument(
        "--loaded-at",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="ISO time with offset (now)",
    )
    load_options.add_argument(
        "--run-date", type=date.fromisoformat, help="ISO day (that of the load time)"
    )
    load_options.add_argument(
        "--feed-style", choices=STYLES, default=RunSettings.feed_style
    )
    load_options.add_argument("--drop-deleted-customers", action="store_true")
    load_options.add_argument(
        "--take-late-rows",
        action="store_true",
        help="also load rows dated before the watermark",
    )

    run_options = argparse.ArgumentParser(add_help=False, parents=[load_options])
    run_options.add_argument(
        "--views",
        action="store_true",
        help="the landing folder was filled by the land command",
    )
    db_options = _database_options()
    partner_options = _partner_options()

    parser = argparse.ArgumentParser(
        "dealerlake", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True)
    for name, run in RUNS.items():
        command = commands.add_parser(
            name, parents=[run_options], help=run.__doc__.splitlines()[0]
        )
        command.set_defaults(command=_run, run=run)

    restate = commands.add_parser(
        "restate",
        parents=[run_options],
        help="Apply changed config to the stored tables.",
    )
    restate.set_defaults(command=_restate)

    land = commands.add_parser(
        "land",
        parents=[lake_options, db_options],
        help="Replace a landed view over JDBC.",
    )
    land.add_argument("source", choices=SOURCES)
    land.add_argument("--landing", required=True, help="folder of the landed views")
    land.add_argument(
        "--date-column",
        help="pull only rows in which it has reached the source's watermark (all rows)",
    )
    land.set_defaults(command=_land)

    pull = commands.add_parser(
        "pull",
        parents=[lake_options, db_options],
        help="Add a view's new rows to its earlier pulls.",
    )
    pull.add_argument("--landing", required=True, help="folder of this view's pulls")
    pull.add_argument(
        "--date-column",
        required=True,
        help="the date by which the view's watermark goes",
    )
    pull.set_defaults(command=_pull)

    stream = commands.add_parser(
        "stream", parents=[load_options], help="Keep a table current as extracts land."
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every", help="polling interval, such as '4 hours' (stop once caught up)"
    )
    stream.set_defaults(command=_stream)

    send = commands.add_parser(
        "send",
        parents=[lake_options, partner_options],
        help="Post stored feeds to the partner.",
    )
    send.add_argument("--feeds", nargs="+", choices=FEEDS, default=list(FEEDS))
    send.add_argument(
        "--changes-only",
        action="store_true",
        help="leave out what the partner already holds",
    )
    send.set_defaults(command=_send)

    sync = commands.add_parser(
        "sync",
        parents=[run_options, partner_options],
        help="Load what is new and post what changed.",
    )
    sync.set_defaults(command=_sync, feeds=list(FEEDS))

    superseded = commands.add_parser(
        "superseded",
        parents=[lake_options],
        help="List the folders that no table needs.",
    )
    superseded.set_defaults(command=_superseded)
    return parser


def _database_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument("--url", required=True, help="JDBC address")
    options.add_argument(
        "--properties",
        required=True,
        type=Path,
        help="JSON file with user, password and the like",
    )
    options.add_argument("--view", required=True)
    options.add_argument(
        "--split-column", help="number or date by which to read in slices (one slice)"
    )
    options.add_argument("--slices", type=int, default=8)
    return options


def _partner_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument("--url", required=True, help="the partner's base address")
    options.add_argument(
        "--credentials",
        required=True,
        type=Path,
        help="JSON file with email and password",
    )
    options.add_argument(
        "--delivery", required=True, help="names the send log; repeat a name to resume"
    )
    options.add_argument(
        "--path",
        action="append",
        default=[],
        metavar="ENDPOINT=PATH",
        help="required for the census (/v1/ENDPOINT)",
    )
    options.add_argument(
        "--workers",
        type=int,
        default=DeliveryPolicy.workers,
        help="most tasks per endpoint",
    )
    return options
