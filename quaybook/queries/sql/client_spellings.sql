-- Every client name as written, with its key.
WITH written AS (
    SELECT client FROM claim_tracker UNION SELECT client FROM ledger_notes UNION SELECT client FROM open_items
    UNION SELECT client FROM credit_letters UNION SELECT client FROM complaints
    UNION SELECT client FROM invoices UNION SELECT client FROM sales_orders
)
SELECT client,
    coalesce(regexp_replace(client, '$DEBRIS', '', 'g').upper().regexp_replace('$SPACE+', ' ', 'g').trim(), '')
        AS client_key
FROM written
