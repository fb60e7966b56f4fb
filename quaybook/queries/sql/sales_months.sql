-- The monthly sales of both bases, numbered from the newest month.
WITH sales AS (
    SELECT 'INVOICES' AS basis, last_day(invoice_date) AS month_end, amount FROM invoices
    UNION ALL SELECT 'OPEN_DEBITS', last_day(doc_date), amount FROM open_items WHERE amount > 0
)
SELECT basis, month_end, sum(amount) AS sold, row_number() OVER (PARTITION BY basis ORDER BY month_end DESC) AS step
FROM sales WHERE month_end IS NOT NULL AND amount IS NOT NULL GROUP BY basis, month_end
