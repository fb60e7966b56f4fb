-- The invoices with their three numbers normalised.
SELECT * EXCLUDE (invoice_no, delivery_no, order_no),
    nullif(regexp_replace(regexp_replace(regexp_replace(COLUMNS('_no$'), '$DEBRIS', '', 'g'), '$PADDING', '', 'g'),
        '\.0$', ''), '')
FROM invoices
