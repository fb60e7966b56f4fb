"""Consolidate module summaries into the monthly dashboard and maintain the KPI history."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quaybook.errors import ConfigError
from quaybook.functions.money import MONEY_SUM_TYPE
from quaybook.functions.sql import first_matching_label, is_in, literal
from quaybook.functions.text import regex_matches
from quaybook.operators import dashboard
from quaybook.operators.dashboard import INDICATORS, KPI_KEY
from quaybook.plans import SUMMARY
from quaybook.relational.documents import build_summary_document
from quaybook.relational.frames import (
    DESK_COLUMN,
    aggregate,
    with_columns,
    desk_columns,
    join,
    null_safe_join,
    project,
    union_by_name,
)
from quaybook.relational.ranking import top
from quaybook.relational.summaries import ensure_groups
from quaybook.relational.upserts import KeyedTable
from quaybook.session import run_concurrently
from quaybook.sources import inbox
from quaybook.storage.files import Location
from quaybook.storage.folders import TableFolder
from quaybook.storage.releases import Destination, publish
from quaybook.storage.scratch import checkpoint, materialize

_MONTH_PATTERN = r"^\d{4}-(0[1-9]|1[0-2])$"

_SUMMARY_SCHEMA = (
    f"module string, {DESK_COLUMN} string, figures map<string, double>,"
    f" alerts array<struct<alert: string, case_count: bigint, amount: {MONEY_SUM_TYPE}>>, damaged string"
)


def run_dashboard(
    spark: SparkSession,
    month: str,
    summary_paths: Sequence[str],
    out_dir: Destination,
    *,
    history_dir: str | None = None,
    per_folder: bool = False,
) -> TableFolder:
    """Build a month's ``kpi_dashboard`` and ``alert_feed`` from module summaries, and write both as tables and JSON.

    Modules without a summary are omitted; if a module has several, the last path takes precedence.
    Unreadable summaries are listed in ``skipped_summaries``. If ``history_dir`` is set, the KPIs
    overwrite that month in the history, and ``kpi_trend`` is written once the history has several months.
    Set ``per_folder`` when the summaries contain one document per desk.
    """
    if not re.match(_MONTH_PATTERN, month):
        raise ConfigError(f"The month must be given as yyyy-MM, not {month!r}")
    if not summary_paths:
        raise ConfigError("A dashboard needs at least one summary")
    paths = [str(path) for path in summary_paths]
    documents = _read_summaries(spark, paths).drop(
        *([] if per_folder else [DESK_COLUMN])
    )
    valid_summaries = checkpoint(
        top(documents.filter("problem IS NULL"), 1, ["precedence"], ["module"])
    )
    kpis = dashboard.build_kpi_table(valid_summaries, month)
    alerts = project(valid_summaries, "module AS domain_name", "inline(alerts)")
    with publish(spark, out_dir) as out:
        tasks = {
            "tables": lambda: out.save_all(
                kpi_dashboard=kpis,
                alert_feed=alerts,
                skipped_summaries=_find_skipped_summaries(documents, paths),
            ),
            "summary": lambda: out.save_documents(
                SUMMARY,
                build_summary_document(
                    "DASHBOARD",
                    {"month": month},
                    {},
                    {"indicators": kpis, "alerts": alerts},
                ),
            ),
        }
        if history_dir is not None:
            tasks["history"] = lambda: _update_history(
                get_kpi_history_table(spark, history_dir), month, kpis, out
            )
        run_concurrently(spark, **tasks)
    return out


def get_kpi_history_table(spark: SparkSession, history_dir: str) -> KeyedTable:
    """Return the KPI history table, keyed by month and indicator."""
    return KeyedTable(spark, history_dir, KPI_KEY)


def merge_reported_kpis(
    spark: SparkSession, files: DataFrame | str, history_dir: str
) -> DataFrame:
    """Merge the KPI sheets of the desks' workbooks into the history table, and return the full history.

    KPIs from earlier dashboards are inserted only for keys missing from the history. Each folder's latest
    dashboard is then upserted, so it takes precedence. Both steps are idempotent.
    """
    rows = inbox.decode(
        inbox.as_inbox(spark, files),
        inbox.WORKBOOK_EXTENSIONS,
        sheet=dashboard.KPI_SHEET,
    )
    reported_kpis = checkpoint(dashboard.extract_reported_kpis(materialize(rows)))
    history = get_kpi_history_table(spark, history_dir)
    earlier_kpis = dashboard.deduplicate_reported_kpis(
        reported_kpis.filter("NOT is_current")
    )
    history.upsert(
        join(earlier_kpis, history.read(), KPI_KEY, "left_anti")
        if history.exists()
        else earlier_kpis
    )
    history.upsert(
        dashboard.deduplicate_reported_kpis(reported_kpis.filter("is_current"))
    )
    return history.read()


def _read_summaries(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Parse each non-empty line of the existing paths as a JSON summary, setting ``problem`` on invalid rows."""
    empty_df = spark.range(0).selectExpr("'' AS value", "'' AS path", "0 AS precedence")
    line_dfs = (
        with_columns(
            spark.read.text(path), path=literal(path), precedence=str(-position)
        )
        for position, path in enumerate(paths)
        if Location(spark, path).exists()
    )
    parse_expr = f"from_json(value, {literal(_SUMMARY_SCHEMA)}, map('columnNameOfCorruptRecord', 'damaged'))"
    parsed_df = (
        union_by_name(empty_df, *line_dfs)
        .filter("value <> ''")
        .selectExpr("path", "precedence", f"inline(array({parse_expr}))")
    )
    error_conditions = {
        "not valid JSON": "damaged IS NOT NULL",
        "not a module's summary": f"figures IS NULL OR module IS NULL OR NOT {is_in('module', INDICATORS)}",
    }
    return with_columns(parsed_df, problem=first_matching_label(error_conditions)).drop(
        "damaged"
    )


def _find_skipped_summaries(documents: DataFrame, paths: list[str]) -> DataFrame:
    lines = ensure_groups(
        documents.select("path", "precedence", "problem"),
        [{"path": path} for path in paths],
    )
    problem_expr = "IF(count(precedence) = 0, 'missing or empty', max(problem))"
    return aggregate(lines, ["path"], problem=problem_expr).filter(
        "problem IS NOT NULL"
    )


def _update_history(
    history: KeyedTable, month: str, kpis: DataFrame, out: TableFolder
) -> None:
    """Replace all of the month's stored KPIs for this run's desks, including those of modules absent from this run."""
    rows_to_replace = (
        history.read().filter(f"kpi_month = {literal(month)}")
        if history.exists()
        else None
    )
    if rows_to_replace is not None and desk_columns(kpis):
        rows_to_replace = null_safe_join(
            rows_to_replace, project(kpis), [], "left_semi"
        )
    history.upsert(kpis, removed=rows_to_replace)
    history_df = history.read()
    months = (
        history_df.filter(regex_matches("kpi_month", _MONTH_PATTERN))
        .selectExpr("sort_array(collect_set(kpi_month))")
        .first()[0]
    )
    if len(months) > 1:
        out.save("kpi_trend", dashboard.kpi_trend(history_df, months))
