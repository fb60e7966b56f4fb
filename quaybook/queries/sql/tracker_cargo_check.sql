WITH cargoes AS (
    SELECT row_id, bl_date, nullif(vessel_key, '') AS ship,
        nullif(regexp_replace(regexp_replace(regexp_replace(COLUMNS('_no$'), '$DEBRIS', '', 'g'), '$PADDING', '', 'g'),
            '\.0$', ''), '')
    FROM deliveries d JOIN vessel_names v ON v.vessel IS NOT DISTINCT FROM d.vessel
), agreed AS (
    SELECT row_id, nullif(client_key, '') AS buyer,
        regexp_replace(order_no, '$DEBRIS', '', 'g').regexp_replace('$PADDING', '', 'g').regexp_replace('\.0$', '')
            AS number,
        nullif(regexp_replace(incoterm, '$DEBRIS', '', 'g').upper().regexp_extract('FOB|CFR|CIF|DPU|DAP|CPT'), '')
            AS term
    FROM sales_orders o JOIN client_spellings c ON c.client IS NOT DISTINCT FROM o.client
    QUALIFY row_id = min(row_id) OVER (PARTITION BY number)
), kept AS (
    SELECT row_id, nullif(c.vessel_key, '') AS ship, nullif(client_key, '') AS buyer, c.bl_start, c.bl_end,
        regexp_replace(sales_invoice, '$DEBRIS', '', 'g').regexp_replace('$PADDING', '', 'g').regexp_replace('\.0$', '')
            AS number,
        nullif(upper(t.delivery_mode).regexp_extract('FOB|CFR|CIF|DPU|DAP|CPT'), '') AS term
    FROM tracker_merge JOIN tracker_cleansing c USING (row_id) JOIN tidy_tracker t USING (row_id)
    JOIN claim_tracker USING (row_id)
), traced AS (
    SELECT k.*,
        (SELECT min(row_id) FROM cargoes WHERE delivery_no = i.delivery_no) AS invoiced,
        (SELECT list(row_id) FROM cargoes WHERE ship = k.ship AND bl_date BETWEEN k.bl_start AND k.bl_end) AS sailed
    FROM kept k LEFT JOIN (
        FROM numbered_invoices QUALIFY row_id = min(row_id) OVER (PARTITION BY invoice_no)
    ) i ON i.invoice_no = k.number
)
SELECT t.row_id,
    CASE WHEN invoiced IS NOT NULL THEN 'INVOICE' WHEN len(sailed) = 1 THEN 'VOYAGE'
        WHEN len(sailed) > 1 THEN 'AMBIGUOUS' ELSE 'NONE' END AS cargo_link,
    d.row_id AS delivery_row_id, o.row_id AS order_row_id,
    coalesce(t.term, '?') AS line_incoterm, coalesce(o.term, '?') AS order_incoterm,
    t.ship <> d.ship AS vessel_differs, d.bl_date NOT BETWEEN bl_start - 3 AND bl_end + 3 AS date_differs,
    t.buyer <> o.buyer AS client_differs, t.term <> o.term AS incoterm_differs,
    o.term IS NOT NULL AND (line_incoterm = 'FOB')::INT + (order_incoterm = 'FOB')::INT = 1 AS terms_reversed
FROM traced t
LEFT JOIN cargoes d ON d.row_id = coalesce(invoiced, if(len(sailed) = 1, sailed[1], NULL))
LEFT JOIN agreed o ON o.number = d.order_no
