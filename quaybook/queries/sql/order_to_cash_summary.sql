WITH sums AS (
    SELECT
        CASE WHEN grouping(bl_month) = 0 THEN 'MONTH' WHEN grouping(client) = 0 THEN 'CLIENT'
            WHEN grouping(cargo_status) = 0 THEN 'CARGO_STATUS' WHEN grouping(alert) = 0 THEN 'ALERT'
            WHEN grouping(overdue_bucket) = 0 THEN 'OVERDUE_BUCKET' ELSE 'TOTAL' END AS dimension,
        concat(bl_month, client, cargo_status, alert, overdue_bucket) AS group_value,
        count(*) AS cargoes, count(*) FILTER (is_unbilled) AS not_invoiced,
        coalesce(sum(expected), 0)::DECIMAL(28, 2) AS expected, coalesce(sum(invoiced), 0)::DECIMAL(28, 2) AS invoiced,
        coalesce(sum(paid), 0)::DECIMAL(28, 2) AS paid, coalesce(sum(balance), 0)::DECIMAL(28, 2) AS balance,
        coalesce(sum(amount_gap), 0)::DECIMAL(28, 2) AS amount_gap,
        median(days_to_invoice::DOUBLE) AS median_days_to_invoice, median(days_to_pay::DOUBLE) AS median_days_to_pay
    FROM (SELECT * REPLACE (coalesce(client, '') AS client), strftime(bl_date, '%Y-%m') AS bl_month,
        cargo_status = 'NOT_INVOICED' AS is_unbilled FROM order_to_cash)
    GROUP BY GROUPING SETS (bl_month, client, cargo_status, alert, overdue_bucket, ())
)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY balance DESC, group_value) AS place FROM sums
