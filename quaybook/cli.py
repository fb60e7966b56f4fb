"""Run a post-sales job and print the folder that it published.

An input is a Parquet path, a CSV file or a workbook, which may be given as book.xlsx:sheet.
"""

from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quaybook.config import DEFAULT_FAMILY, Config
from quaybook.errors import ConfigError, InputError
from quaybook.operators.comparison import ComparisonConfig
from quaybook.plans import crosschecks, intake, modules
from quaybook.plans.comparison import run_comparison
from quaybook.plans.dashboard import run_dashboard
from quaybook.plans.folder_run import run_folder_claims, run_folders
from quaybook.plans.leakage import run_leakage
from quaybook.plans.ledger_history import LedgerHistory
from quaybook.plans.reconciliation import run_reconciliation
from quaybook.plans.report_figures import run_report_figures
from quaybook.session import build_session
from quaybook.sources.plain_text import UTF8
from quaybook.sources.tables import read_any, read_tracker
from quaybook.storage.folders import TableFolder
from quaybook.storage.releases import get_latest_release

# Options forwarded to the job as keyword arguments of the same name, mapped to (type, help text).
# Omitted options fall back to the job's defaults.
SETTINGS = {
    "absolute": (bool, "ignore the signs of amounts"),
    "alert_days": (int, "age from which a claim without a note is stale"),
    "as_of": (date.fromisoformat, "reporting day, as yyyy-MM-dd"),
    "by_keywords": (
        bool,
        "recognise sheets by keywords rather than by known header names",
    ),
    "choices": (
        str,
        "JSON file that names folders' ledger, trackers (the master first) and freight files",
    ),
    "collapse": (bool, "add up the rows of a key before comparing"),
    "config": (
        str,
        "JSON file with families, direction rules, note codes or header names",
    ),
    "date_key": (str, "left key column that the date tolerance applies to"),
    "date_tolerance": (int, "days by which paired dates may differ"),
    "despatch_ratio": (
        float,
        "share of the demurrage rate that applies without a despatch rate",
    ),
    "dunning_days": (int, "days overdue after which an item is chased"),
    "encoding": (
        str,
        "the encoding of files without a byte-order mark, such as cp1252; UTF-8 if left out",
    ),
    "export_date": (date.fromisoformat, "day of the ledger export, as yyyy-MM-dd"),
    "families": (str, "claim families separated by commas, or 'all'"),
    "history_dir": (str, "folder of the KPI history"),
    "invoice_days": (int, "days after the BL date by which a cargo should be invoiced"),
    "multiline": (bool, "let quoted fields hold line breaks, as they may by default"),
    "separator": (
        str,
        "the character between fields; detected for each file if left out",
    ),
    "sheet": (str, "the one sheet to read from each workbook"),
    "sheet_prefixes": (
        lambda text: text.split(","),
        "name prefixes of the sheets to read, separated by commas",
    ),
    "sla_days": (int, "days within which a complaint should be closed"),
    "split_by_folder": (bool, "give each folder its own directory in every table"),
    "start": (date.fromisoformat, "first BL date in scope, as yyyy-MM-dd"),
    "tolerance": (float, "amount up to which a difference counts as nothing"),
    "tolerance_days": (
        int,
        "days by which the BL dates of a claim and a note may differ",
    ),
    "tolerance_pct": (
        float,
        "percentage of the left amount up to which a gap counts as nothing",
    ),
    "warn_days": (int, "days ahead of expiry at which a letter of credit is flagged"),
    "with_dossiers": (
        bool,
        "also write each claim with all the text of its lines and notes",
    ),
}

# Help text for the remaining options, which are strings (mostly paths). Unlisted options are input tables.
_ARGUMENT_HELP = {
    "inputs": "a file, or a folder of files with a subfolder per desk",
    "month": "month of the figures, as yyyy-MM",
    "out": "folder to publish in",
    "reconciliation": "a family's folder in the output of 'reconcile', such as claims/demdesp",
}

Handler = Callable[[SparkSession, Namespace, dict], TableFolder]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected job, exiting with a one-line error message on invalid input."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    settings = {
        name: value
        for name, value in vars(args).items()
        if name in SETTINGS and value is not None
    }
    try:
        print(args.handler(spark or build_session(), args, settings).path)
    except (ConfigError, InputError, FileNotFoundError) as error:
        parser.exit(1, f"quaybook: {error}\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.exit(
            1, f"quaybook: {error.getMessageParameters()['path']} does not exist\n"
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("quaybook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, description: str, handler: Handler, required: str, optional: str = ""
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(handler=handler)
        for option in f"{required} out {optional}".split():
            arg_type, help_text = SETTINGS.get(
                option, (str, _ARGUMENT_HELP.get(option, "input table"))
            )
            flag = "--" + option.replace("_", "-")
            type_kwargs = (
                {"action": BooleanOptionalAction}
                if arg_type is bool
                else {"type": arg_type}
            )
            subparser.add_argument(
                flag,
                **type_kwargs,
                help=help_text,
                required=option not in optional.split(),
            )
        if "inputs" not in required and "month" not in required:
            subparser.add_argument(
                "--split-csv",
                action="store_true",
                help="take every line of a CSV input as a record",
            )
            subparser.add_argument("--csv-separator", help=SETTINGS["separator"][1])
            subparser.add_argument(
                "--csv-encoding", default=UTF8, help=SETTINGS["encoding"][1]
            )
        return subparser

    add_command(
        "run",
        "run every module that the files of each folder allow",
        _make_file_handler(run_folders),
        "inputs as_of",
        "start families alert_days history_dir split_by_folder by_keywords choices config",
    )
    add_command(
        "claims",
        "reconcile and analyse the claims of each folder, on detected or named files",
        _make_file_handler(run_folder_claims),
        "inputs",
        "choices by_keywords as_of start families alert_days config",
    )
    add_command(
        "detect",
        "tell what each file is",
        _make_file_handler(intake.run_detection),
        "inputs",
        "by_keywords config",
    )
    add_command(
        "ingest",
        "extract the cells of files",
        _make_file_handler(intake.run_ingest),
        "inputs",
        "sheet sheet_prefixes",
    )
    add_command(
        "profile",
        "describe unknown files",
        _make_file_handler(intake.run_file_profile),
        "inputs",
    )
    add_command(
        "land",
        "load recognised sheets into typed tables",
        _make_file_handler(intake.run_landing),
        "inputs",
        "config",
    )
    load_handler = _make_file_handler(intake.run_export_load)
    add_command(
        "load",
        "load delimited exports of any size as one table",
        load_handler,
        "inputs",
        "separator multiline encoding",
    )
    add_command(
        "ledger-history",
        "add a ledger export to the history",
        _handle_ledger_history,
        "ledger export_date",
        "config",
    )

    reconcile_parser = add_command(
        "reconcile",
        "reconcile claim trackers with the ledger",
        _handle_reconcile,
        "ledger",
        "start tolerance_days families with_dossiers config",
    )
    cargo_check_parser = add_command(
        "cargo-check",
        "check claim trackers against the cargoes sold",
        _handle_cargo_check,
        "orders deliveries invoices",
        "tolerance_days families config",
    )
    for subparser in (reconcile_parser, cargo_check_parser):
        subparser.add_argument(
            "--tracker",
            action="append",
            required=True,
            help="once per file, the master first",
        )
    add_command(
        "figures",
        "publish a reconciliation's figures as JSON",
        _handle_figures,
        "reconciliation ledger",
        "as_of config",
    )
    add_command(
        "leakage",
        "find where the money of reconciled claims leaks",
        _handle_leakage,
        "reconciliation ledger",
        "freight as_of alert_days tolerance config",
    )

    add_command(
        "order-to-cash",
        "track cargoes from order to payment",
        _make_table_handler(
            modules.run_order_to_cash, "orders", "deliveries", "invoices", "payments"
        ),
        "orders deliveries invoices as_of",
        "payments invoice_days config",
    )
    aging_handler = _make_table_handler(modules.run_aged_balance, "items", "sales")
    add_command(
        "aging",
        "age client accounts",
        aging_handler,
        "items as_of",
        "sales dunning_days config",
    )
    lc_handler = _make_table_handler(modules.run_lc_monitoring, "register")
    add_command(
        "lc",
        "watch letters of credit",
        lc_handler,
        "register as_of",
        "warn_days config",
    )
    add_command(
        "blocked-payments",
        "list the unpaid invoices, those that a letter of credit blocks first",
        _make_table_handler(
            crosschecks.run_blocked_payments, "invoices", "payments", "register"
        ),
        "invoices register as_of",
        "payments config",
    )
    sla_handler = _make_table_handler(modules.run_complaint_sla, "register")
    add_command(
        "complaints",
        "check complaints against the service level",
        sla_handler,
        "register as_of",
        "sla_days config",
    )
    laytime_handler = _make_table_handler(modules.run_laytime_audit, "calls")
    add_command(
        "laytime",
        "recompute demurrage and despatch",
        laytime_handler,
        "calls",
        "despatch_ratio config",
    )

    compare_parser = add_command(
        "compare",
        "reconcile any two tables",
        _handle_compare,
        "left right",
        "date_tolerance date_key tolerance tolerance_pct absolute collapse",
    )
    compare_parser.add_argument(
        "--key", action="append", required=True, help="LEFT=RIGHT, once per key"
    )
    compare_parser.add_argument(
        "--amount", action="append", default=[], help="LEFT=RIGHT, once per amount"
    )

    dashboard_parser = add_command(
        "dashboard",
        "consolidate module summaries",
        _handle_dashboard,
        "month",
        "history_dir",
    )
    dashboard_parser.add_argument(
        "--summary", action="append", required=True, help="once per module"
    )
    return parser


def _read(spark: SparkSession, args: Namespace, option: str) -> DataFrame | None:
    path = vars(args)[option]
    return (
        None
        if path is None
        else read_any(
            spark, path, not args.split_csv, args.csv_separator, args.csv_encoding
        )
    )


def _read_trackers(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    config = Config.load(args.config)
    prefixes = config.family(args.families or DEFAULT_FAMILY).sheet_prefixes
    csv_options = not args.split_csv, args.csv_separator, args.csv_encoding
    return [
        read_tracker(spark, path, prefixes, config, *csv_options)
        for path in args.tracker
    ]


def _make_file_handler(job: Callable[..., TableFolder]) -> Handler:
    return lambda spark, args, settings: job(spark, args.inputs, args.out, **settings)


def _make_table_handler(job: Callable[..., TableFolder], *input_names: str) -> Handler:
    return lambda spark, args, settings: job(
        *(_read(spark, args, name) for name in input_names), args.out, **settings
    )


def _handle_reconcile(
    spark: SparkSession, args: Namespace, settings: dict
) -> TableFolder:
    tracker_dfs = _read_trackers(spark, args)
    return run_reconciliation(
        _read(spark, args, "ledger"), tracker_dfs, args.out, **settings
    )


def _handle_cargo_check(
    spark: SparkSession, args: Namespace, settings: dict
) -> TableFolder:
    sales_dfs = (
        _read(spark, args, name) for name in ("orders", "deliveries", "invoices")
    )
    return crosschecks.run_cargo_check(
        _read_trackers(spark, args), *sales_dfs, args.out, **settings
    )


def _handle_ledger_history(
    spark: SparkSession, args: Namespace, settings: dict
) -> TableFolder:
    return LedgerHistory(spark, args.out).add(_read(spark, args, "ledger"), **settings)


def _handle_figures(
    spark: SparkSession, args: Namespace, settings: dict
) -> TableFolder:
    return run_report_figures(
        get_latest_release(spark, args.reconciliation),
        _read(spark, args, "ledger"),
        args.out,
        **settings,
    )


def _handle_leakage(
    spark: SparkSession, args: Namespace, settings: dict
) -> TableFolder:
    reconciliation = get_latest_release(spark, args.reconciliation)
    ledger_df = _read(spark, args, "ledger")
    return run_leakage(
        reconciliation,
        ledger_df,
        args.out,
        freight=_read(spark, args, "freight"),
        **settings,
    )


def _handle_compare(
    spark: SparkSession, args: Namespace, settings: dict
) -> TableFolder:
    def parse_column_pairs(specs: list[str]) -> dict[str, tuple[str, str]]:
        return {
            left: (left, right or left)
            for left, _, right in (spec.partition("=") for spec in specs)
        }

    comparison_config = ComparisonConfig(
        parse_column_pairs(args.key), parse_column_pairs(args.amount), **settings
    )
    return run_comparison(
        _read(spark, args, "left"),
        _read(spark, args, "right"),
        comparison_config,
        args.out,
    )


def _handle_dashboard(
    spark: SparkSession, args: Namespace, settings: dict
) -> TableFolder:
    return run_dashboard(spark, args.month, args.summary, args.out, **settings)
