"""Jobs that cross-check a desk's datasets against each other."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from quaybook.config import DEFAULT_FAMILY, Config, ConfigSource
from quaybook.functions.money import total
from quaybook.operators.blocked_payments import classify_blocked_payments
from quaybook.operators.claims import cargoes, tracker
from quaybook.operators.claims.rules import ClaimRules
from quaybook.operators.credit_letters import with_lc_alerts
from quaybook.operators.order_to_cash import compute_invoice_balances
from quaybook.relational.frames import aggregate, project
from quaybook.sources.tables import conform
from quaybook.storage.folders import TableFolder
from quaybook.storage.releases import Destination, publish
from quaybook.storage.scratch import materialize


def run_cargo_check(
    trackers: DataFrame | Sequence[DataFrame],
    orders: DataFrame,
    deliveries: DataFrame,
    invoices: DataFrame,
    out_dir: Destination,
    *,
    families: str = DEFAULT_FAMILY,
    tolerance_days: int = 3,
    config: ConfigSource = None,
) -> TableFolder:
    """Merge the trackers (master first) and validate them against the cargoes sold.

    Writes ``tracker_cargo_check``, with one row per tracker line, and ``cargo_check_summary``, with the count of
    each mismatch and the amount claimed on reversed terms per link type.
    """
    config = Config.load(config)
    tracker_dfs = [trackers] if isinstance(trackers, DataFrame) else trackers
    combined_trackers = tracker.combine_trackers(
        [conform(df, "claim_tracker", config) for df in tracker_dfs]
    )
    sales_tables = {
        "invoices": invoices,
        "deliveries": deliveries,
        "sales_orders": orders,
    }
    sales_tables = [
        conform(table, layout, config) for layout, table in sales_tables.items()
    ]
    coded_lines = tracker.code_lines(
        combined_trackers, ClaimRules(families=families, config=config), "sales_invoice"
    )
    required_columns = (
        "row_id",
        "file_rank",
        *tracker.LINE_DEDUP_KEY,
        "bl_end",
        "client",
        "delivery_mode",
        "sales_invoice",
    )
    lines = tracker.merge_trackers(materialize(project(coded_lines, *required_columns)))
    with publish(combined_trackers.sparkSession, out_dir) as out:
        checked_lines = out.save(
            "tracker_cargo_check",
            cargoes.check_cargoes(materialize(lines), *sales_tables, tolerance_days),
        )
        agg_exprs = {
            "lines": "count(*)",
            **{name: f"count_if({name})" for name in cargoes.MISMATCH_FLAGS},
        }
        summary = aggregate(
            checked_lines,
            ["cargo_link"],
            **agg_exprs,
            reversed_amount=total("amount", "terms_reversed"),
        )
        out.save("cargo_check_summary", summary)
    return out


def run_blocked_payments(
    invoices: DataFrame,
    payments: DataFrame | None,
    letters: DataFrame,
    out_dir: Destination,
    *,
    as_of: date,
    config: ConfigSource = None,
) -> TableFolder:
    """Identify unpaid invoices that are blocked by a letter of credit.

    Writes the work list ``blocked_cargo_payments``, and ``blocked_payment_summary`` with the balance per payment state.
    """
    config = Config.load(config)
    conformed_payments = (
        None if payments is None else conform(payments, "payments", config)
    )
    balances = compute_invoice_balances(
        conform(invoices, "invoices", config), conformed_payments
    )
    letters_with_alerts = with_lc_alerts(
        conform(letters, "credit_letters", config), as_of
    )
    with publish(invoices.sparkSession, out_dir) as out:
        unpaid_invoices = out.save(
            "blocked_cargo_payments",
            classify_blocked_payments(balances, letters_with_alerts, as_of),
        )
        agg_exprs = {
            "invoices": "count(*)",
            "overdue": total("balance", "overdue_days > 0"),
            "balance": total("balance"),
        }
        out.save(
            "blocked_payment_summary",
            aggregate(unpaid_invoices, ["payment_state"], **agg_exprs),
        )
    return out
