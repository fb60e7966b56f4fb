WITH named_letters AS (
    SELECT row_id AS letter, lc_stage <> 'SETTLED' AS is_unsettled, alert, discrepancy_count,
        regexp_replace(invoice_no, '$DEBRIS', '', 'g').regexp_replace('$PADDING', '', 'g').regexp_replace('\.0$', '')
            AS number
    FROM credit_letters JOIN lc_monitoring USING (row_id)
), counted AS (
    SELECT b.row_id, b.invoice_no, client_key, b.balance, (DATE '2026-09-30' - due_date)::INT AS overdue_days,
        count(letter) AS letters, count(*) FILTER (is_unsettled) AS unsettled_letters,
        count(*) FILTER (is_unsettled AND alert = 'EXPIRED') AS expired_letters,
        count(*) FILTER (is_unsettled AND discrepancy_count > 0) AS discrepant_letters
    FROM invoice_balances b
    JOIN invoices i USING (row_id)
    JOIN client_spellings c ON c.client IS NOT DISTINCT FROM i.client
    LEFT JOIN named_letters ON number = b.invoice_no
    WHERE b.balance > 0.01 GROUP BY ALL
)
SELECT *,
    CASE WHEN expired_letters > 0 OR discrepant_letters > 0 THEN 'BLOCKED' WHEN unsettled_letters > 0 THEN 'LC_PENDING'
        WHEN letters > 0 THEN 'LC_SETTLED' ELSE 'NO_LC' END AS payment_state,
    row_number() OVER (ORDER BY payment_state <> 'BLOCKED', balance DESC, row_id) AS place
FROM counted
