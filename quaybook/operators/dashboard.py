"""Management KPIs and alerts across all modules, and monthly KPI history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.functions.money import UNSIGNED_DECIMAL_PATTERN, cast_to_money, total
from quaybook.functions.sql import is_in, literal, map_lookup
from quaybook.functions.text import regex_extract
from quaybook.relational.frames import (
    aggregate,
    with_columns,
    null_safe_join,
    project,
    with_totals,
)
from quaybook.relational.ranking import top
from quaybook.relational.summaries import get_total_row

KPI_KEY = ["kpi_month", "domain_name", "indicator_name"]

# The indicators for each module, grouped by unit. '%' indicators are stored as fractions.
INDICATORS = {
    "CLAIMS": {
        "count": ("claims", "failed_controls"),
        "USD": (
            "claimed",
            "certain",
            "time_bar_risk",
            "to_confirm",
            "payable_to_settle",
        ),
        "%": ("billing_rate", "collection_rate"),
        "days": ("days_to_issue", "days_to_pay"),
    },
    "ORDER_TO_CASH": {
        "count": ("cargoes", "not_invoiced"),
        "USD": ("invoiced", "balance"),
        "days": ("median_days_to_invoice", "median_days_to_pay"),
    },
    "AGING": {
        "count": ("dunning_items",),
        "USD": ("debits", "net", "dunning_amount"),
        "%": ("share_over_90",),
        "days": ("dso",),
    },
    "LC": {
        "count": ("letters", "active_alerts", "discrepant_letters"),
        "USD": ("unpaid", "fees"),
        "days": ("median_days_to_present", "median_days_to_pay"),
    },
    "COMPLAINTS": {
        "count": ("complaint_count", "backlog", "late"),
        "USD": ("claimed",),
        "%": ("acceptance_rate",),
        "days": ("median_handling_days",),
    },
    "LAYTIME": {
        "count": ("calls", "mismatched"),
        "USD": ("demurrage", "despatch", "gap"),
    },
}

# The worksheet where desks record dashboard KPIs, and the mapping from column name to sheet header.
KPI_SHEET = "KPI"
KPI_HEADERS = {
    "kpi_month": "Mois",
    "domain_name": "Domaine",
    "indicator_name": "Indicateur",
    "figure": "Valeur",
    "unit": "Unité",
    "note": "Lecture",
}


def build_control_alerts(controls: DataFrame) -> DataFrame:
    """Build an alert for each failed integrity control."""
    failed = controls.filter("NOT passed")
    return project(
        failed,
        alert="concat('CONTROL_', control_no)",
        case_count="violations",
        amount=cast_to_money("NULL"),
    )


def build_cargo_alerts(cargo_summary: DataFrame) -> DataFrame:
    """Build alerts for cargoes that are uninvoiced, long overdue or invoiced for the wrong amount."""
    return _groups_to_alerts(
        cargo_summary.filter("dimension = 'ALERT' AND group_value <> ''"),
        "group_value",
        "cargoes",
    )


def build_lc_alerts(lc_summary: DataFrame) -> DataFrame:
    """Build alerts for letters of credit that need action."""
    return _groups_to_alerts(
        lc_summary.filter("dimension = 'ALERT'"), "group_value", "active_alerts"
    )


def build_complaint_alerts(complaint_summary: DataFrame) -> DataFrame:
    """Build alerts for complaints that breach the SLA."""
    unpivot_expr = "stack(2, 'OPEN_LATE', open_late, 'CLOSED_LATE', closed_late) AS (sla_status, complaints)"
    return _groups_to_alerts(
        project(get_total_row(complaint_summary), unpivot_expr),
        "sla_status",
        "complaints",
    )


def build_dunning_alerts(items: DataFrame) -> DataFrame:
    """Build an alert with the count and total amount of open items due for dunning."""
    dunning_items = with_columns(items.filter("to_dun"), alert="'DUNNING'")
    return aggregate(
        dunning_items, ["alert"], case_count="count(*)", amount=total("amount")
    )


def build_kpi_table(summaries: DataFrame, month: str) -> DataFrame:
    """Explode rows of ``module`` and a ``figures`` map into the month's KPIs, one row per entry in ``INDICATORS``."""
    indicators_by_module = {
        module: [
            {"indicator_name": name, "unit": unit}
            for unit, names in names_by_unit.items()
            for name in names
        ]
        for module, names_by_unit in INDICATORS.items()
    }
    return project(
        summaries.selectExpr(
            "*", f"inline({map_lookup('module', indicators_by_module)})"
        ),
        kpi_month=literal(month),
        domain_name="module",
        indicator_name="indicator_name",
        figure="figures[indicator_name]",
        unit="unit",
    )


def extract_reported_kpis(rows: DataFrame) -> DataFrame:
    """Extract KPI values from the KPI sheets of decoded workbooks; ``is_current`` flags each folder's latest file."""
    kpi_rows = rows.filter(f"sheet = '{KPI_SHEET}'")
    header_positions = f"transform({literal(list(KPI_HEADERS.values()))}, header -> int(array_position(cells, header)))"
    valid_headers = with_columns(
        kpi_rows.filter("row_no = 1"), positions=header_positions
    ).filter("NOT array_contains(positions, 0)")
    latest_files = project(
        top(valid_headers, 1, [F.desc("arrived_at"), F.desc("file_id")]),
        "file_id",
        is_current="true",
    )
    valid_sheets = null_safe_join(
        project(valid_headers, "file_id", "sheet_pos", "positions"),
        latest_files,
        ["file_id"],
    )
    raw_kpis = project(
        null_safe_join(
            kpi_rows.filter("row_no > 1"),
            valid_sheets,
            ["file_id", "sheet_pos"],
            "inner",
        ),
        *("file_id", "file_name", "sheet_pos", "row_no"),
        is_current="is_current IS NOT NULL",
        **{
            name: f"get(cells, positions[{index}] - 1)"
            for index, name in enumerate(KPI_HEADERS)
        },
    )
    numeric_text = regex_extract(
        "figure", rf"^[+-]?{UNSIGNED_DECIMAL_PATTERN}([eE][+-]?\d+)?\z"
    )
    return with_columns(
        raw_kpis.dropna(subset=KPI_KEY), figure=f"try_cast({numeric_text} AS double)"
    )


def deduplicate_reported_kpis(kpis: DataFrame) -> DataFrame:
    """Deduplicate ``extract_reported_kpis`` output on ``KPI_KEY``, keeping the first row by file name, then position."""
    deduplicated = top(
        kpis, 1, ["file_name", "file_id", "sheet_pos", "row_no"], KPI_KEY
    )
    return project(deduplicated, *KPI_HEADERS, "file_id")


def kpi_trend(history: DataFrame, months: Sequence[str]) -> DataFrame:
    """Pivot KPI history to one column per month, such as ``m_2026_05``; return no rows if it covers only one month."""
    trend_flag = aggregate(history, has_trend="min(kpi_month) <> max(kpi_month)")
    pivoted = aggregate(
        history.filter(f"figure IS NOT NULL AND {is_in('kpi_month', months)}"),
        ["domain_name", "indicator_name"],
        **{
            f"m_{month.replace('-', '_')}": f"max(IF(kpi_month = {literal(month)}, figure, NULL))"
            for month in months
        },
    )
    return with_totals(pivoted, trend_flag).filter("has_trend").drop("has_trend")


def _groups_to_alerts(
    groups: DataFrame, alert_column: str, count_column: str
) -> DataFrame:
    """Convert groups with a positive case count to alerts with a null amount."""
    return project(
        groups.filter(f"{count_column} > 0"),
        alert=alert_column,
        case_count=count_column,
        amount=cast_to_money("NULL"),
    )
