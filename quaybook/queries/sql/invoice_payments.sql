-- Each invoice row with the number of its payment lines and what they leave open.
WITH settlements AS (
    SELECT regexp_replace(invoice_no, '$DEBRIS', '', 'g').regexp_replace('$PADDING', '', 'g').regexp_replace('\.0$',
        '') AS number, *
    FROM payments
)
SELECT i.row_id, i.invoice_no, count(p.row_id) AS payment_count,
    CASE WHEN count(paid) > 0 THEN sum(paid) WHEN count(balance) > 0 THEN coalesce(amount, 0) - sum(balance)
        ELSE 0 END::DECIMAL(28, 2) AS paid,
    CASE WHEN count(balance) > 0 THEN sum(balance) WHEN count(paid) > 0 THEN coalesce(amount, 0) - sum(paid)
        ELSE coalesce(amount, 0) END::DECIMAL(28, 2) AS balance,
    max(paid_date) AS last_paid
FROM numbered_invoices i LEFT JOIN settlements p ON p.number = i.invoice_no GROUP BY i.row_id, i.invoice_no, amount
