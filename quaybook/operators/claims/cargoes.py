"""Link tracker lines to the cargoes that were sold.

The incoterm determines who owes demurrage to whom. The tracker's incoterm is entered manually, so the sales order
is the source of truth.
"""

from pyspark.sql import DataFrame

from quaybook.functions.claims import extract_incoterm
from quaybook.functions.sql import first_matching_label
from quaybook.functions.text import (
    clean_text,
    document_join_key,
    normalize_party_name,
    vessel_key,
)
from quaybook.relational.frames import (
    aggregate,
    with_columns,
    null_safe_join,
    over,
    project,
    union_by_name,
)
from quaybook.relational.ranking import top
from quaybook.storage.scratch import materialize

MISMATCH_FLAGS = (
    "vessel_differs",
    "date_differs",
    "client_differs",
    "incoterm_differs",
    "terms_reversed",
)

_BL_SPAN_KEY = ["vessel_key", "bl_start", "bl_end"]


def check_cargoes(
    lines: DataFrame,
    invoices: DataFrame,
    deliveries: DataFrame,
    orders: DataFrame,
    tolerance_days: int = 3,
) -> DataFrame:
    """Join parsed tracker lines to their cargo's delivery and order, and add the ``MISMATCH_FLAGS``.

    ``lines`` must have a ``sales_invoice`` column. ``cargo_link`` is INVOICE if the line references an invoice that
    references a delivery. Otherwise it depends on the number of the vessel's deliveries within the line's BL span:
    VOYAGE for one, AMBIGUOUS for several, else NONE. Duplicate document numbers resolve to the first row.

    A flag is null if either side is unknown, and a BL date may fall up to ``tolerance_days`` outside the span.
    ``terms_reversed`` is true if the order has an incoterm and exactly one of the two incoterms is FOB.
    """
    cargoes = materialize(
        project(
            deliveries,
            *("row_id", "bl_date"),
            vessel_key=vessel_key("vessel"),
            **{
                column: document_join_key(column)
                for column in ("delivery_no", "order_no")
            },
        )
    )
    with_invoices = null_safe_join(
        with_columns(lines, invoice_no=document_join_key("sales_invoice")),
        _join_invoices_to_cargoes(invoices, cargoes),
        ["invoice_no"],
    )
    link_conditions = {
        "INVOICE": "invoiced_row_id IS NOT NULL",
        "VOYAGE": "sailings = 1",
        "AMBIGUOUS": "sailings > 1",
    }
    linked = with_columns(
        null_safe_join(
            with_invoices, _match_deliveries_by_bl_span(lines, cargoes), _BL_SPAN_KEY
        ),
        cargo_link=first_matching_label(link_conditions, otherwise="NONE"),
        delivery_row_id="coalesce(invoiced_row_id, IF(sailings = 1, sailed_row_id, NULL))",
    )
    exceeds_tolerance = f"greatest(datediff(bl_start, sold.bl_date), datediff(sold.bl_date, bl_end)) > {tolerance_days}"
    checked = with_columns(
        null_safe_join(
            linked, _join_cargoes_to_orders(cargoes, orders), ["delivery_row_id"]
        ),
        order_row_id="sold.order_row_id",
        line_incoterm=extract_incoterm(clean_text("delivery_mode")),
        order_incoterm="coalesce(sold.incoterm, '?')",
        vessel_differs="nullif(vessel_key, '') <> nullif(sold.vessel_key, '')",
        date_differs=exceeds_tolerance,
        client_differs=f"nullif({normalize_party_name('client')}, '') <> nullif(sold.client_key, '')",
        incoterm_differs="nullif(line_incoterm, '?') <> nullif(order_incoterm, '?')",
        terms_reversed="order_incoterm <> '?' AND (line_incoterm = 'FOB') <> (order_incoterm = 'FOB')",
    )
    return checked.drop(
        "invoice_no", "invoiced_row_id", "sailings", "sailed_row_id", "sold"
    )


def _deduplicate_by(df: DataFrame, key_column: str) -> DataFrame:
    return top(df.filter(f"{key_column} IS NOT NULL"), 1, ["row_id"], [key_column])


def _join_invoices_to_cargoes(invoices: DataFrame, cargoes: DataFrame) -> DataFrame:
    """Map each ``invoice_no`` to the row ID of the delivery it references."""
    invoice_keys = project(
        invoices,
        "row_id",
        invoice_no=document_join_key("invoice_no"),
        delivery_no=document_join_key("delivery_no"),
    )
    unique_deliveries = project(
        _deduplicate_by(cargoes, "delivery_no"), "delivery_no", invoiced_row_id="row_id"
    )
    unique_invoices = _deduplicate_by(invoice_keys, "invoice_no").filter(
        "delivery_no IS NOT NULL"
    )
    return project(
        null_safe_join(unique_invoices, unique_deliveries, ["delivery_no"], "inner"),
        "invoice_no",
        "invoiced_row_id",
    )


def _join_cargoes_to_orders(cargoes: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each delivery with a ``sold`` struct holding its voyage and its order's client and incoterm."""
    order_terms = project(
        _deduplicate_by(
            project(
                orders,
                "row_id",
                "client",
                "incoterm",
                order_no=document_join_key("order_no"),
            ),
            "order_no",
        ),
        "order_no",
        order_row_id="row_id",
        client_key=normalize_party_name("client"),
        incoterm=extract_incoterm(clean_text("incoterm")),
    )
    sale_struct = "struct(vessel_key, bl_date, order_row_id, client_key, incoterm)"
    return project(
        null_safe_join(cargoes, order_terms, ["order_no"]),
        delivery_row_id="row_id",
        sold=sale_struct,
    )


def _match_deliveries_by_bl_span(lines: DataFrame, cargoes: DataFrame) -> DataFrame:
    """Count the deliveries for each vessel and BL span, and pick one from the span's latest delivery date.

    The count is the difference between the vessel's running counts at the two span boundaries. This avoids a range
    join of lines to deliveries, which would blow up for frequent liner sailings or long spans.
    """
    spans = project(
        lines.filter("vessel_key <> '' AND bl_start IS NOT NULL"), *_BL_SPAN_KEY
    ).distinct()
    boundaries = project(
        spans,
        *_BL_SPAN_KEY,
        "stack(2, -1, date_sub(bl_start, 1), 1, bl_end) AS (side, bl_date)",
    )
    events = union_by_name(
        cargoes.filter("bl_date IS NOT NULL"),
        project(boundaries, "vessel_key", "bl_date"),
    )
    daily_counts = aggregate(
        events, ["vessel_key", "bl_date"], sailed="count(row_id)", row_id="min(row_id)"
    )
    running_window = over(daily_counts, ["vessel_key"], "ORDER BY bl_date")
    running_exprs = {
        "sailed": f"sum(sailed) {running_window}",
        "last": f"last(row_id, true) {running_window}",
    }
    running_counts = project(daily_counts, "vessel_key", "bl_date", **running_exprs)
    return aggregate(
        null_safe_join(boundaries, running_counts, ["vessel_key", "bl_date"]),
        _BL_SPAN_KEY,
        sailings="sum(side * sailed)",
        sailed_row_id="max(IF(side = 1, last, NULL))",
    )
