WITH sums AS (
    SELECT c.claim_id, c.vessel_key, bl_start, bl_end, type_key, line_count, claimed, count(d.row_id) AS doc_count,
        coalesce(string_agg(d.doc_no, ' ; ' ORDER BY d.row_id), '') AS doc_numbers,
        coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28, 2) AS debits,
        coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(28, 2) AS credits,
        coalesce(sum(abs(amount)), 0)::DECIMAL(28, 2) AS billed,
        coalesce(sum(collected), 0)::DECIMAL(28, 2) AS collected,
        coalesce(sum(open_amount), 0)::DECIMAL(28, 2) AS open_amount
    FROM claim_keys c
    LEFT JOIN (FROM document_matching WHERE is_retained) m USING (claim_id)
    LEFT JOIN ledger_preparation d ON d.row_id = m.doc_row_id
    GROUP BY ALL
)
SELECT sums.*, if(doc_count > 0, claimed - billed, NULL)::DECIMAL(28, 2) AS gap,
    CASE WHEN doc_count = 0 THEN 'NOT_BILLED' WHEN open_amount = 0 THEN 'SETTLED' WHEN collected = 0 THEN 'UNCOLLECTED'
        ELSE 'PARTIAL' END AS billing_status,
    CASE WHEN doc_count = 0 THEN NULL WHEN abs(gap) <= 1 OR abs(gap) * 200 <= claimed THEN 'OK'
        WHEN gap > 0 THEN 'UNDER_BILLED' ELSE 'OVER_BILLED' END AS amount_check,
    match_method
FROM sums JOIN match_methods USING (claim_id)
