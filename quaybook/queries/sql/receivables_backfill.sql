WITH months AS (
    SELECT last_day(day) AS month_end
    FROM generate_series(DATE '2024-01-01', DATE '2026-09-01', INTERVAL 1 MONTH) t(day)
), settlements AS (
    SELECT regexp_replace(invoice_no, '$DEBRIS', '', 'g').regexp_replace('$PADDING', '', 'g').regexp_replace('\.0$',
        '') AS number, paid, paid_date
    FROM payments
), owed AS (
    SELECT month_end, i.due_date,
        coalesce(trim(regexp_replace(upper(regexp_replace(i.client, '$DEBRIS', '', 'g')), '$SPACE+', ' ', 'g')), '')
            AS client_key,
        b.balance + CASE WHEN count(p.paid) > 0 THEN coalesce(sum(p.paid) FILTER (paid_date > month_end), 0)
            WHEN last_paid > month_end THEN b.paid ELSE 0 END AS amount
    FROM invoice_balances b
    JOIN invoices i USING (row_id)
    JOIN months ON i.invoice_date <= month_end
    LEFT JOIN settlements p ON p.number = b.invoice_no
    GROUP BY row_id, month_end, i.client, i.due_date, b.balance, b.paid, last_paid
)
SELECT month_end, client_key, count(*) AS open_invoices, sum(greatest(amount, 0))::DECIMAL(28, 2) AS debits,
    sum(least(amount, 0))::DECIMAL(28, 2) AS credits, sum(amount)::DECIMAL(28, 2) AS net,
    sum(if(amount > 0 AND month_end - due_date > 30, amount, 0))::DECIMAL(28, 2) AS over_30,
    sum(if(amount > 0 AND month_end - due_date > 90, amount, 0))::DECIMAL(28, 2) AS over_90
FROM owed WHERE amount <> 0 GROUP BY ALL
