"""Consolidate claims from a legacy and a current system, and run data quality checks."""

import logging
import os
import shlex
import tomllib
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterable, Sequence
from dataclasses import fields, replace
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from claimloom.catalog import QUERIES
from claimloom.jobs.audits import (
    RunSettings,
    run_lineage_job,
    run_restatement_job,
    run_rule_impact_job,
)
from claimloom.jobs.bind import run_bind_job, run_scheme_list_job
from claimloom.jobs.current import (
    run_claims_review_job,
    run_current_job,
    run_manual_link_job,
)
from claimloom.jobs.legacy import run_legacy_job
from claimloom.jobs.loads import (
    LOADS,
    run_database_import,
    run_load_job,
    run_workbook_load,
)
from claimloom.jobs.quality import run_quality_job, run_tender_job
from claimloom.jobs.refresh import run_refresh
from claimloom.jobs.register import ClaimRegister
from claimloom.models.jobs import (
    run_decline_risk,
    run_income_duration,
    run_link_scoring,
)
from claimloom.options import DEFAULT_RULES, RuleSettings, StageOptions
from claimloom.periods import DEFAULT_DATES, EXTERNAL_DATES, ReportingDates
from claimloom.session import build_session
from claimloom.sources.database import DatabaseTable
from claimloom.sources.deliveries import read_delivered_lines
from claimloom.sources.extracts import Extracts
from claimloom.sources.reports import REPORTS
from claimloom.sources.schemas import CLAIM_REGISTER, MANUAL_LINKS
from claimloom.sources.staging import list_superseded_versions, restore_output
from claimloom.sources.tables import InputError, publish, read_claims, read_published
from claimloom.sources.workbooks import Workbooks, Worksheets
from claimloom.streaming import cases, payments, quality
from claimloom.streaming.runner import read_inbox

MODELS = {
    "decline_risk": run_decline_risk,
    "income_duration": run_income_duration,
    "link_scoring": run_link_scoring,
}

# Stream name -> (job builder, tables it reads from the inbox).
STREAMS = {
    "benefit_payments": (payments.benefit_payments, ["payment_lines"]),
    "monthly_payments": (payments.monthly_payments, ["legacy_payments"]),
    "payment_matching": (
        payments.payment_matching,
        ["payment_headers", "payment_lines"],
    ),
    "membership": (cases.membership, ["case_records"]),
    "diagnosis_files": (cases.diagnosis_files, ["report_lines"]),
    "exception_counts": (quality.exception_counts, ["claim_register"]),
}

RULE_OPTIONS = ("rules", "add", "remove", "earliest-date")
LEGACY_OPTIONS = ("legacy-start", "legacy-end", "drop-excluded", *RULE_OPTIONS)
CURRENT_OPTIONS = (
    "cutover",
    "end",
    "run",
    "external-payments",
    "excluded-status",
    "strip-sheet-ids",
    *RULE_OPTIONS,
)
ALL_OPTIONS = tuple(dict.fromkeys([*LEGACY_OPTIONS, *CURRENT_OPTIONS]))

_DATE_OPTION_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# add_argument kwargs for the non-date options.
_OPTION_KWARGS = {
    "drop-excluded": {
        "action": "store_true",
        "help": "drop 'Exclude', keep unmapped claims",
    },
    "external-payments": {
        "action": "store_true",
        "help": "use the external system's money",
    },
    "excluded-status": {
        "action": "append",
        "default": [],
        "help": "a status that should carry no money",
    },
    "strip-sheet-ids": {
        "action": "store_true",
        "help": "ignore white space in hand-typed ids",
    },
    "rules": {
        "type": Path,
        "metavar": "FILE",
        "help": "TOML file with rule lists, or with what to add and remove",
    },
}
_LIST_EDIT_HELP = {
    "add": f"add a text to one of the rule lists: {', '.join(RuleSettings.list_names())}",
    "remove": "remove a text from a rule list",
}


def _build_extracts(spark: SparkSession, args: Namespace) -> Extracts:
    workbooks = {
        name: _workbooks(
            path, (sheet for report, sheet in args.sheet if report == name)
        )
        for name, path in args.workbook
    }
    tables, reports = dict(args.table), dict(args.csv)
    return Extracts(
        spark,
        args.input,
        tables,
        reports,
        args.database_claims,
        _read_toml(args.wordings),
        workbooks,
    )


def _workbooks(path: str, sheets: Iterable[str]) -> Workbooks:
    """Build a workbook source. Only one- or two-digit values are sheet positions, so a year is a valid sheet name."""
    sheet_refs = tuple(
        int(sheet) if sheet.isdecimal() and len(sheet) < 3 else sheet
        for sheet in sheets
    )
    return Workbooks(path, sheet_refs or Workbooks.sheets)


def _read_toml(path: Path | None) -> dict:
    try:
        return tomllib.loads(path.read_text(encoding="utf-8")) if path else {}
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise InputError(f"{path}: {error}") from error


def _build_reporting_dates(args: Namespace) -> ReportingDates:
    defaults = (
        EXTERNAL_DATES if getattr(args, "external_payments", False) else DEFAULT_DATES
    )
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(ReportingDates)
    }
    return replace(
        defaults, **{name: value for name, value in overrides.items() if value}
    )


def _build_stage_options(args: Namespace) -> StageOptions:
    flags = {
        name: getattr(args, name, False)
        for name in ("drop_excluded", "external_payments", "strip_sheet_ids")
    }
    return StageOptions(
        **flags,
        excluded_statuses=tuple(getattr(args, "excluded_status", ())),
        rules=_build_rule_settings(args),
    )


def _build_rule_settings(args: Namespace) -> RuleSettings:
    """Build the rule settings from the defaults, applying the ``--rules`` file first and then the other options."""
    rules = _apply_rule_edits(DEFAULT_RULES, _read_toml(args.rules))
    for operation in _LIST_EDIT_HELP:
        for name, text in getattr(args, operation):
            rules = _apply_rule_edits(rules, {name: {operation: [text]}})
    return replace(rules, earliest_date=args.earliest_date or rules.earliest_date)


def _apply_rule_edits(rules: RuleSettings, edits: dict) -> RuleSettings:
    try:
        return rules.edited(**edits)
    except ValueError as error:
        raise InputError(str(error)) from error


def _legacy(spark: SparkSession, args: Namespace) -> None:
    """Build the legacy claims table."""
    run_legacy_job(
        _build_extracts(spark, args),
        args.output,
        _build_reporting_dates(args),
        _build_stage_options(args),
    )


def _current(spark: SparkSession, args: Namespace) -> None:
    """Build the current claims table and its review reports."""
    run_current_job(
        _build_extracts(spark, args),
        args.output,
        _build_reporting_dates(args),
        _build_stage_options(args),
    )


def _run_review(spark: SparkSession, args: Namespace) -> None:
    """Write the duplicate flag and amount breakdown for each current claim."""
    run_claims_review_job(
        _build_extracts(spark, args),
        args.output,
        _build_reporting_dates(args),
        _build_stage_options(args),
    )


def _run_bind(spark: SparkSession, args: Namespace) -> None:
    """Combine the legacy and current claims tables using the key map."""
    run_bind_job(
        spark,
        args.legacy_table,
        args.current_table,
        args.key_map,
        args.output,
        args.run,
    )


def _run_quality(spark: SparkSession, args: Namespace) -> None:
    """Validate a claims table against all data quality rules."""
    run_quality_job(
        read_claims(spark, args.claims), args.output, _build_rule_settings(args)
    )


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Run all four stages, reusing those that are up to date."""
    run_refresh(
        _build_extracts(spark, args),
        args.output,
        _build_reporting_dates(args),
        _build_stage_options(args),
    )


def _run_scheme_list(spark: SparkSession, args: Namespace) -> None:
    """Build the bound table for one scheme list."""
    run_scheme_list_job(
        _build_extracts(spark, args),
        args.name,
        args.output,
        _build_reporting_dates(args),
        _build_stage_options(args),
    )


def _run_restate(spark: SparkSession, args: Namespace) -> None:
    """Report claim-level differences between the given settings and earlier ones."""
    run_restatement_job(
        _build_extracts(spark, args),
        args.output,
        args.before,
        (_build_reporting_dates(args), _build_stage_options(args)),
        args.list,
    )


def _run_impact(spark: SparkSession, args: Namespace) -> None:
    """Report the impact of rule list edits on outcomes, exceptions and amounts."""
    proposed_rules = _apply_rule_edits(
        _build_rule_settings(args), _read_toml(args.edits)
    )
    run_rule_impact_job(
        _build_extracts(spark, args),
        args.output,
        proposed_rules,
        _build_reporting_dates(args),
        _build_stage_options(args),
    )


def _run_manual_link(spark: SparkSession, args: Namespace) -> None:
    """Resolve external payments that match multiple claims using a sheet of manual links."""
    if args.links.lower().endswith(".xlsx"):
        sheets = Worksheets(spark, _workbooks(args.links, args.links_sheet))
        sheets.require_columns(MANUAL_LINKS.names)
        links_df = sheets.rows(MANUAL_LINKS)
    else:
        links_df = read_published(spark, args.links, MANUAL_LINKS)
    run_manual_link_job(
        _build_extracts(spark, args),
        links_df,
        args.output,
        _build_reporting_dates(args),
        _build_stage_options(args),
    )


def _run_lineage(spark: SparkSession, args: Namespace) -> None:
    """Trace every benefit from the extract to the bound table."""
    run_lineage_job(
        _build_extracts(spark, args),
        args.output,
        _build_reporting_dates(args),
        _build_stage_options(args),
    )


def _run_tender(spark: SparkSession, args: Namespace) -> None:
    """Write each scheme's recent claims with their tender exceptions."""
    run_tender_job(
        read_claims(spark, args.claims),
        args.output,
        _build_reporting_dates(args).end,
        args.years,
        _build_rule_settings(args),
    )


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Load delivered CSV files into a typed table."""
    folders, _ = LOADS[args.name]
    run_load_job(
        read_delivered_lines(spark, args.deliveries, folders), args.name, args.output
    )


def _run_load_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Load the worksheets of payment workbooks into a typed table."""
    run_workbook_load(spark, _workbooks(args.workbooks, args.sheet), args.output)


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert deliveries of new and corrected claims into the claim register."""
    register = ClaimRegister(spark, args.output)
    for delivery in args.deliveries:
        register.merge(read_published(spark, delivery, CLAIM_REGISTER))


def _run_import_database(spark: SparkSession, args: Namespace) -> None:
    """Import the claims analytics table over JDBC."""
    secrets = (
        {"password": os.environ[args.password_variable]}
        if args.password_variable
        else {}
    )
    source = DatabaseTable(
        args.url,
        args.table,
        args.split_column,
        args.connections,
        dict(args.property) | secrets,
    )
    run_database_import(spark, source, args.output)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that incrementally updates a table from an inbox directory."""
    build_job, tables = STREAMS[args.name]
    input_dfs = [read_inbox(spark, f"{args.inbox}/{table}", table) for table in tables]
    if build_job is payments.benefit_payments:
        static_extracts = Extracts(spark, args.input or args.inbox)
        input_dfs += static_extracts["payment_headers"], static_extracts["benefits"]
        job = build_job(
            *input_dfs,
            args.output,
            _build_reporting_dates(args),
            _build_rule_settings(args),
        )
    elif build_job is quality.exception_counts:
        job = build_job(*input_dfs, args.output, _build_rule_settings(args))
    else:
        job = build_job(*input_dfs, args.output)
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()


def _run_train(spark: SparkSession, args: Namespace) -> None:
    """Train a model, save it and write its scores."""
    train = (
        partial(run_link_scoring, rules=_build_rule_settings(args))
        if args.name == "link_scoring"
        else MODELS[args.name]
    )
    publish(train(_build_extracts(spark, args), args.output), args.output, "scores")


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query with its default parameters."""
    publish(QUERIES[args.name](spark, args.input), args.output, args.name)


def _run_versions(spark: SparkSession, args: Namespace) -> None:
    """List the previous versions of an output, oldest first."""
    for version in list_superseded_versions(spark, f"{args.output}/{args.name}"):
        print(version)


def _run_restore(spark: SparkSession, args: Namespace) -> None:
    """Restore a previous version of an output, along with any outputs replaced together with it."""
    try:
        print(
            "Restored",
            ", ".join(
                restore_output(spark, f"{args.output}/{args.name}", args.version)
            ),
        )
    except FileNotFoundError as error:
        raise InputError(str(error)) from error


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _add_key_value_option(parser: ArgumentParser, option: str, help_text: str) -> None:
    parser.add_argument(
        option,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _add_settings_options(parser: ArgumentParser, names: Sequence[str]) -> None:
    for name in names:
        if name in _LIST_EDIT_HELP:
            _add_key_value_option(parser, f"--{name}", _LIST_EDIT_HELP[name])
        else:
            parser.add_argument(
                f"--{name}", **_OPTION_KWARGS.get(name, _DATE_OPTION_KWARGS)
            )


def _parse_run_settings(text: str) -> RunSettings:
    parser = ArgumentParser(prog="--before", add_help=False)
    _add_settings_options(parser, ALL_OPTIONS)
    args = parser.parse_args(shlex.split(text))
    return _build_reporting_dates(args), _build_stage_options(args)


def _add_extract_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input",
        required=True,
        help="folder that holds the extracts as <table>.parquet",
    )
    _add_key_value_option(parser, "--table", "a table that is stored elsewhere")
    _add_key_value_option(
        parser,
        "--csv",
        f"a report to read from CSV files instead: {', '.join(REPORTS)}",
    )
    _add_key_value_option(
        parser,
        "--workbook",
        "one of those reports to read from .xlsx workbooks instead",
    )
    _add_key_value_option(
        parser,
        "--sheet",
        "a worksheet of such a report, by name or position; by default the first",
    )
    parser.add_argument(
        "--wordings",
        type=Path,
        help="TOML file: per report, the column that a header means",
    )
    parser.add_argument("--database-claims", help="a table written by import-database")


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``action`` to its handler."""
    parser = ArgumentParser(prog="claimloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        settings: Sequence[str] = (),
        reads_extracts: bool = False,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        subparser.add_argument("--output", required=True, help="folder to write to")
        _add_key_value_option(subparser, "--conf", "a Spark setting")
        _add_settings_options(subparser, settings)
        if reads_extracts:
            _add_extract_options(subparser)
        return subparser

    add_command("refresh", _run_refresh, ALL_OPTIONS, reads_extracts=True)
    add_command("legacy", _legacy, LEGACY_OPTIONS, reads_extracts=True)
    add_command("current", _current, CURRENT_OPTIONS, reads_extracts=True)
    add_command(
        "review", _run_review, ["cutover", "end", *RULE_OPTIONS], reads_extracts=True
    )
    add_command(
        "lineage",
        _run_lineage,
        [*LEGACY_OPTIONS, "cutover", "end", "strip-sheet-ids"],
        reads_extracts=True,
    )

    impact_parser = add_command("impact", _run_impact, ALL_OPTIONS, reads_extracts=True)
    impact_parser.add_argument(
        "--edits",
        type=Path,
        required=True,
        help="TOML file like that of --rules: what is proposed",
    )

    link_parser = add_command(
        "hand-link",
        _run_manual_link,
        ["cutover", "end", "strip-sheet-ids", *RULE_OPTIONS],
        reads_extracts=True,
    )
    link_parser.set_defaults(external_payments=True)
    link_parser.add_argument(
        "--links",
        required=True,
        help="external_claim and benefit_id, as Parquet, .csv or .xlsx",
    )
    link_parser.add_argument(
        "--links-sheet",
        action="append",
        default=[],
        help="their worksheet; by default the first",
    )

    restate_parser = add_command(
        "restate", _run_restate, ALL_OPTIONS, reads_extracts=True
    )
    restate_parser.add_argument(
        "--list", help="the name of a list of schemes; by default all schemes"
    )
    restate_parser.add_argument(
        "--before",
        type=_parse_run_settings,
        default="",
        help="earlier settings: --before='--end 2019-10-31'",
    )

    bind_parser = add_command("bind", _run_bind, ["run"])
    for table_option in ("--legacy-table", "--current-table", "--key-map"):
        bind_parser.add_argument(
            table_option,
            required=True,
            help="a Parquet table, or CSV if it ends in .csv",
        )

    quality_parser = add_command("quality", _run_quality, RULE_OPTIONS)
    tender_parser = add_command("tender", _run_tender, ["end", *RULE_OPTIONS])
    for subparser in (quality_parser, tender_parser):
        subparser.add_argument(
            "--claims", required=True, help="a bound table or a register"
        )
    tender_parser.add_argument(
        "--years", type=int, default=5, help="how far back decided claims are included"
    )

    scheme_list_parser = add_command(
        "scheme-list", _run_scheme_list, ALL_OPTIONS, reads_extracts=True
    )
    scheme_list_parser.add_argument("name", help="the list's name in the lookup sheets")

    load_parser = add_command("load", _run_load)
    load_parser.add_argument("name", choices=LOADS)
    load_parser.add_argument(
        "--deliveries",
        required=True,
        help="folder with one folder of CSV files per report",
    )

    workbooks_parser = add_command("load-workbooks", _run_load_workbooks)
    workbooks_parser.add_argument(
        "--workbooks", required=True, help="an .xlsx file, or a folder of them"
    )
    workbooks_parser.add_argument(
        "--sheet",
        action="append",
        default=[],
        help="a worksheet's name or position; by default 1",
    )

    add_command("merge", _run_merge).add_argument(
        "deliveries", nargs="+", help="Parquet tables, or CSV if they end in .csv"
    )

    database_parser = add_command("import-database", _run_import_database)
    database_parser.add_argument("--url", required=True, help="the JDBC address")
    database_parser.add_argument("--table", required=True)
    database_parser.add_argument(
        "--split-column",
        default=DatabaseTable.split_column,
        help="a whole-number or date column",
    )
    database_parser.add_argument(
        "--connections", type=int, default=DatabaseTable.connections
    )
    database_parser.add_argument(
        "--password-variable", help="the environment variable that holds the password"
    )
    _add_key_value_option(
        database_parser, "--property", "a connection property, such as user"
    )

    stream_parser = add_command(
        "stream", _run_stream, ["cutover", "end", *RULE_OPTIONS]
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="folder with one folder of arriving files per table",
    )
    stream_parser.add_argument(
        "--input",
        help="folder with the extracts that stand still; by default the inbox",
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else catch up and stop",
    )

    add_command("train", _run_train, RULE_OPTIONS, reads_extracts=True).add_argument(
        "name", choices=MODELS
    )

    versions_parser = add_command("versions", _run_versions)
    restore_parser = add_command("restore", _run_restore)
    for subparser in (versions_parser, restore_parser):
        subparser.add_argument(
            "name",
            help="a table or report within the output folder, with its .parquet or .csv",
        )
    restore_parser.add_argument(
        "--version", help="one of those that 'versions' lists; by default the last"
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    query_parser.add_argument(
        "--input",
        required=True,
        help="folder that holds the extracts as <table>.parquet",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On missing or malformed input, exit with an error message instead of a traceback."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)
    try:
        args.action(build_session(settings=dict(args.conf)), args)
    except InputError as error:
        raise SystemExit(f"claimloom: {error}") from error
