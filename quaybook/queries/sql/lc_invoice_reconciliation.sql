SELECT normal AS match_key,
    CASE WHEN r.row_id IS NULL THEN 'LEFT_ONLY' WHEN l.row_id IS NULL THEN 'RIGHT_ONLY' ELSE 'MATCHED' END
        AS match_status,
    l.row_id AS left_row_id, r.row_id AS right_row_id, l.amount AS left_amount, r.amount AS right_amount,
    (l.amount - r.amount)::DECIMAL(28, 2) AS gap,
    if(match_status = 'MATCHED', if(abs(gap) <= 1 OR abs(gap) * 200 <= abs(l.amount), 'OK', 'GAP'), NULL)
        AS amount_check
FROM (FROM credit_letters JOIN comparison_keys ON written IS NOT DISTINCT FROM invoice_no) l
FULL JOIN (FROM invoices JOIN comparison_keys ON written IS NOT DISTINCT FROM invoice_no) r USING (normal)
