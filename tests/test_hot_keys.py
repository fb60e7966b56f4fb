"""Tests for skewed inputs, where one hot key accounts for a large share of the rows."""

import pytest

from quaybook.operators.claims.cargoes import check_cargoes
from quaybook.operators.claims.dossiers import claim_descriptions
from quaybook.operators.claims.reconciliation import reconcile, tracker_detail
from quaybook.operators.claims.rules import ClaimRules
from quaybook.operators.claims.tracker import code_lines
from quaybook.operators.comparison import ComparisonConfig, compare_tables
from quaybook.operators.order_to_cash import track_cargoes
from quaybook.relational.frames import with_columns
from tests.support import build
from tests.support.compare import executed_plan, single_row, values
from tests.support.plans import recorded_plans

ROW_COUNT = 30_000


def replicate_row(row, **columns):
    """Replicate a one-row DataFrame ``ROW_COUNT`` times across partitions, deriving ``columns`` from ``row_id``."""
    replicated_df = with_columns(
        row, row_id=f"explode(sequence(1L, {ROW_COUNT}L))"
    ).repartition(8, "row_id")
    return with_columns(replicated_df, **columns)


def skewed_key_expr(hot_key: str) -> str:
    """Return a SQL expression that yields ``hot_key`` for a third of the rows and a unique key for the rest."""
    return f"IF(row_id % 3 = 0, {hot_key}, string(row_id))"


def assert_row_count_and_skew_join(df, expected_count):
    assert df.toArrow().num_rows == expected_count
    assert "skew=true" in executed_plan(df)


@pytest.mark.parametrize("value", ["'0'", "NULL"])
def test_track_cargoes_uses_skew_join_for_hot_order(cluster_like, value):
    def make_replicated_table(layout, **columns):
        return replicate_row(build.make_table(cluster_like, layout, [{}]), **columns)

    unique_key_expr = "string(row_id)"
    orders_df = make_replicated_table("sales_orders", order_no=skewed_key_expr("'0'"))
    deliveries_df = make_replicated_table(
        "deliveries", order_no=skewed_key_expr(value), delivery_no=unique_key_expr
    )
    invoices_df = make_replicated_table(
        "invoices",
        invoice_no=unique_key_expr,
        delivery_no=unique_key_expr,
        order_no=skewed_key_expr(value),
    )
    assert_row_count_and_skew_join(
        track_cargoes(orders_df, deliveries_df, invoices_df, None, build.AS_OF),
        ROW_COUNT,
    )


def test_reconcile_uses_skew_join_for_hot_voyage(cluster_like):
    lines_df = replicate_row(
        build.tracker(cluster_like, [{}]), vessel=skewed_key_expr("'ALPHA'")
    )
    notes_df = replicate_row(
        build.ledger(cluster_like, [{}]),
        vessel=skewed_key_expr("'ALPHA'"),
        doc_no="string(row_id)",
    )
    reconciled = reconcile(notes_df, lines_df).saved()

    claim = single_row(reconciled.claims.filter("vessel_key = 'ALPHA'"))
    assert (claim["line_count"], claim["doc_count"], claim["vessels"]) == (
        ROW_COUNT // 3,
        ROW_COUNT // 3,
        "ALPHA",
    )
    assert_row_count_and_skew_join(reconciled.flagged_documents, ROW_COUNT)
    assert_row_count_and_skew_join(tracker_detail(reconciled), ROW_COUNT)


def test_check_cargoes_avoids_join_explosion_for_hot_vessel(cluster_like):
    lines_df = replicate_row(
        build.tracker(cluster_like, [{}]), vessel=skewed_key_expr("'ALPHA'")
    )
    deliveries_df = replicate_row(
        build.make_table(cluster_like, "deliveries", [{"bl_date": "2025-06-01"}]),
        vessel=skewed_key_expr("'ALPHA'"),
    )
    invoices_df, orders_df = (
        build.make_table(cluster_like, layout, [{}])
        for layout in ("invoices", "sales_orders")
    )
    checked_df = check_cargoes(
        code_lines(lines_df, ClaimRules(), "sales_invoice"),
        invoices_df,
        deliveries_df,
        orders_df,
    )

    assert_row_count_and_skew_join(checked_df, ROW_COUNT)
    assert (
        checked_df.filter(
            "cargo_link = 'AMBIGUOUS' OR delivery_row_id = row_id"
        ).count()
        == ROW_COUNT
    )


def test_client_aggregation_is_pruned_when_not_selected(spark):
    lines_df = replicate_row(build.tracker(spark, [{}]), client="string(row_id)")
    claims_df = reconcile(build.ledger(spark, [{}]), lines_df).claims

    assert "client" not in executed_plan(claims_df.drop("client_names", "regions"))
    assert "collect_list" not in executed_plan(
        claims_df.select("claim_id", "claimed", "billed", "match_method")
    )
    assert single_row(claims_df)["client_names"] == " ; ".join(
        map(str, range(1, ROW_COUNT + 1))
    )


@pytest.mark.parametrize("side", [1, -1])
def test_row_level_comparison_uses_skew_join_for_hot_key_on_either_side(
    cluster_like, side
):
    template_df = build.make_table(cluster_like, "invoices", [{}])
    input_dfs = [
        replicate_row(template_df, invoice_no=skewed_key_expr("'3'")),
        replicate_row(template_df, invoice_no="string(row_id)"),
    ][::side]
    comparison_df = compare_tables(
        *input_dfs,
        ComparisonConfig({"number": ("invoice_no", "invoice_no")}, collapse=False),
    )
    assert_row_count_and_skew_join(comparison_df, ROW_COUNT + ROW_COUNT // 3 - 1)


def test_date_tolerance_matching_uses_skew_join_for_hot_date(cluster_like):
    def make_invoices(invoice_date):
        return replicate_row(
            build.make_table(
                cluster_like, "invoices", [{"invoice_date": invoice_date}]
            ),
            client=skewed_key_expr("'A'"),
        )

    join_keys = {
        "client": ("client", "client"),
        "day": ("invoice_date", "invoice_date"),
    }
    config = ComparisonConfig(join_keys, collapse=False, date_tolerance=1)
    comparison_df = compare_tables(
        make_invoices("2026-03-01"), make_invoices("2026-03-02"), config
    )
    assert_row_count_and_skew_join(comparison_df, ROW_COUNT)
    assert "sequence" not in executed_plan(comparison_df)
    assert (
        comparison_df.filter(
            "match_status = 'MATCHED_NEAR' AND left_row_id = right_row_id"
        ).count()
        == ROW_COUNT
    )


def test_claim_remarks_are_not_collected_into_an_array(spark):
    lines_df = replicate_row(build.tracker(spark, [{}]), remark="string(row_id)")
    notes_df = build.ledger(spark, [{}])
    reconciled = reconcile(notes_df, lines_df).saved()
    with recorded_plans(spark) as plans:
        remarks_df = claim_descriptions(reconciled, notes_df, lines_df).filter(
            "list_name = 'remarks'"
        )

    assert values(remarks_df, "position", "item") == [
        (position, str(position)) for position in range(1, ROW_COUNT + 1)
    ]
    assert not any(
        "collect_" in plan for plan in [*plans[None], executed_plan(remarks_df)]
    )


def test_reconcile_avoids_join_explosion_for_hot_vessel(spark):
    """2,000 overlapping claims each match 300,000 notes. Materialising the 600 million pairs would never finish."""
    lines = [
        {"bl_text": f"1/6/2025 - 1/6/{2025 + year_offset}"}
        for year_offset in range(2000)
    ]
    notes_df = (
        build.ledger(spark, [{}])
        .drop("row_id")
        .selectExpr("*", "explode(sequence(1L, 300000L)) AS row_id")
    )
    reconciled = reconcile(notes_df, build.tracker(spark, lines)).saved()

    assert values(
        reconciled.claims.select("doc_count", "billed").distinct(),
        "doc_count",
        "billed",
    ) == [(300_000, 3e8)]
    flag_counts_df = reconciled.flagged_documents.groupBy(
        "retained_by", "claim_id"
    ).count()
    assert single_row(flag_counts_df) == {
        "retained_by": 2000,
        "claim_id": 2000,
        "count": 300_000,
    }
