WITH cargoes AS (
    SELECT row_id,
        nullif(regexp_replace(regexp_replace(regexp_replace(COLUMNS('_no$'), '$DEBRIS', '', 'g'), '$PADDING', '', 'g'),
            '\.0$', ''), ''),
        bl_date, delivered_qty
    FROM deliveries
), first_versions AS (
    SELECT regexp_replace(order_no, '$DEBRIS', '', 'g').regexp_replace('$PADDING', '', 'g').regexp_replace('\.0$', '')
        AS number,
        regexp_replace(client, '$DEBRIS', '', 'g') AS client, ordered_qty, unit_price
    FROM sales_orders QUALIFY row_number() OVER (PARTITION BY number ORDER BY row_id) = 1
), direct AS (
    SELECT c.row_id, i.row_id AS invoice_row,
        'DELIVERY' AS link FROM cargoes c JOIN numbered_invoices i USING (delivery_no)
), links AS (
    FROM direct
    UNION ALL SELECT c.row_id, i.row_id, 'ORDER' FROM cargoes c JOIN numbered_invoices i USING (order_no)
    WHERE c.row_id NOT IN (SELECT row_id FROM direct)
)
SELECT c.row_id, c.delivery_no, c.order_no, bl_date, delivered_qty, o.client, ordered_qty, unit_price,
    coalesce(link, 'NONE') AS invoice_link,
    if(count(link) > 0, coalesce(string_agg(i.invoice_no, ' ; ' ORDER BY i.row_id), ''), NULL) AS invoice_numbers,
    sum(coalesce(i.amount, 0)) FILTER (link IS NOT NULL)::DECIMAL(28, 2) AS invoiced,
    sum(paid)::DECIMAL(28, 2) AS paid, sum(balance)::DECIMAL(28, 2) AS balance,
    min(invoice_date) AS invoice_date, min(due_date) AS due_date, max(last_paid) AS last_paid
FROM cargoes c
LEFT JOIN first_versions o ON o.number = c.order_no
LEFT JOIN links l ON l.row_id = c.row_id
LEFT JOIN numbered_invoices i ON i.row_id = invoice_row
LEFT JOIN invoice_payments b ON b.row_id = invoice_row
GROUP BY ALL
