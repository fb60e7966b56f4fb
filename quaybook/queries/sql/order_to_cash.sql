WITH cargoes AS (
    SELECT row_id, client, bl_date, round(delivered_qty::DECIMAL(38, 4) * unit_price, 2)::DECIMAL(28, 2) AS expected,
        invoiced, paid, balance, (invoiced - expected)::DECIMAL(28, 2) AS amount_gap,
        (delivered_qty - ordered_qty)::DECIMAL(28, 4) AS qty_gap, (invoice_date - bl_date)::INT AS days_to_invoice,
        (last_paid - invoice_date)::INT AS days_to_pay,
        if(balance > 0.01, DATE '2026-09-30' - due_date, NULL)::INT AS overdue_days
    FROM cargo_links
)
SELECT cargoes.*, overdue_bucket,
    CASE WHEN invoiced IS NULL OR invoiced = 0 THEN 'NOT_INVOICED' WHEN balance <= 0.01 THEN 'COLLECTED'
        WHEN paid > 0.01 THEN 'PARTIAL' ELSE 'UNCOLLECTED' END AS cargo_status,
    CASE WHEN cargo_status = 'NOT_INVOICED' THEN if(DATE '2026-09-30' - bl_date > 15, 'INVOICE_LATE', 'TO_INVOICE')
        WHEN overdue_days > 90 THEN 'OVERDUE_90'
        WHEN abs(amount_gap) > 1 AND abs(amount_gap) * 200 > abs(expected) THEN 'AMOUNT_MISMATCH' END AS alert
FROM cargoes LEFT JOIN overdue_buckets ON overdue_days BETWEEN low AND high
