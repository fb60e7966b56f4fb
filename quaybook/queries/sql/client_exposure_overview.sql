WITH notes AS (
    SELECT client_key, sum(open_amount) FILTER (amount > 0) AS debit_notes,
        sum(open_amount) FILTER (amount < 0) AS credit_notes
    FROM ledger_preparation GROUP BY ALL
), letters AS (
    SELECT client_key, sum(unpaid) AS unpaid, count(*) FILTER (is_active) AS alerts
    FROM lc_monitoring JOIN credit_letters l USING (row_id)
        JOIN client_spellings c ON c.client IS NOT DISTINCT FROM l.client
    GROUP BY ALL
), cases AS (
    SELECT client_key, count(*) FILTER (NOT is_closed) AS backlog, sum(claimed) FILTER (NOT is_closed) AS disputed
    FROM complaint_sla GROUP BY ALL
)
SELECT client_key, coalesce(net, 0)::DECIMAL(28, 2) AS net_receivable,
    coalesce(days_91_180 + over_180, 0)::DECIMAL(28, 2) AS over_90,
    coalesce(debit_notes, 0)::DECIMAL(28, 2) AS open_debit_notes,
    coalesce(credit_notes, 0)::DECIMAL(28, 2) AS open_credit_notes,
    coalesce(unpaid, 0)::DECIMAL(28, 2) AS lc_unpaid, coalesce(alerts, 0) AS lc_alerts,
    coalesce(backlog, 0) AS open_complaints,
    coalesce(disputed, 0)::DECIMAL(28, 2) AS complaint_amount
FROM aged_balance FULL JOIN notes USING (client_key) FULL JOIN letters USING (client_key) FULL
    JOIN cases USING (client_key)
