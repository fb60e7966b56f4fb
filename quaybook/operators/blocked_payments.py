"""Match unpaid cargo invoices to their letters of credit to find payments held up by the bank rather than the client."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.functions.sql import first_matching_label, literal
from quaybook.functions.text import document_join_key, normalize_party_name
from quaybook.relational.frames import aggregate, with_columns, null_safe_join, project
from quaybook.relational.ranking import with_row_number

_IS_UNSETTLED = "lc_stage <> 'SETTLED'"
_LETTER_COUNT_EXPRS = {
    "letters": "count(*)",
    "unsettled_letters": f"count_if({_IS_UNSETTLED})",
    "expired_letters": "count_if(alert = 'EXPIRED')",
    "discrepant_letters": f"count_if({_IS_UNSETTLED} AND discrepancy_count > 0)",
}
_PAYMENT_STATE_CONDITIONS = {
    "BLOCKED": "expired_letters + discrepant_letters > 0",
    "LC_PENDING": "unsettled_letters > 0",
    "LC_SETTLED": "letters > 0",
}


def classify_blocked_payments(
    balances: DataFrame, monitored_letters: DataFrame, as_of: date
) -> DataFrame:
    """Return invoices with a balance above one cent, with their letter of credit counts and ``payment_state``.

    ``balances`` is the output of ``compute_invoice_balances``. An invoice is BLOCKED if it has an unsettled letter
    that has expired or has discrepancies; otherwise it is LC_PENDING, LC_SETTLED or NO_LC. ``place`` ranks blocked
    invoices first, then by descending balance. Letters are aggregated before the join to keep one row per invoice.
    """
    keyed_letters = with_columns(
        monitored_letters, invoice_no=document_join_key("invoice_no")
    ).filter("invoice_no IS NOT NULL")
    unpaid = project(
        balances.filter("balance > 0.01"),
        *(
            "row_id",
            "invoice_no",
            f"{normalize_party_name('client')} AS client_key",
            "balance",
        ),
        overdue_days=f"datediff({literal(as_of)}, due_date)",
    )
    with_counts = null_safe_join(
        unpaid,
        aggregate(keyed_letters, ["invoice_no"], **_LETTER_COUNT_EXPRS),
        ["invoice_no"],
    ).fillna(0, list(_LETTER_COUNT_EXPRS))
    classified = with_columns(
        with_counts,
        payment_state=first_matching_label(
            _PAYMENT_STATE_CONDITIONS, otherwise="NO_LC"
        ),
    )
    return with_row_number(
        classified, [F.expr("payment_state <> 'BLOCKED'"), F.desc("balance"), "row_id"]
    )
