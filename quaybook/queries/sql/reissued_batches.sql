WITH notes AS (
    SELECT d.*, created, claim_id,
        created > min(created) OVER (PARTITION BY vessel_key, d.bl_date, d.doc_type, abs(d.amount)) AS repeats,
        arg_min(claim_id, row_id) FILTER (claim_id IS NOT NULL) OVER (PARTITION BY vessel_key, d.bl_date, d.doc_type)
            AS first_claim
    FROM ledger_preparation d JOIN ledger_notes USING (row_id) JOIN document_delays USING (row_id)
), batches AS (
    SELECT vessel_key, bl_date, doc_type, created, string_agg(doc_no, ' ; ' ORDER BY row_id) AS doc_numbers,
        sum(amount)::DECIMAL(28, 2) AS amount, count(*) FILTER (repeats) AS repeated_amounts,
        sum(open_amount)::DECIMAL(28, 2) AS still_open, first_claim
    FROM notes GROUP BY ALL
)
SELECT * EXCLUDE (still_open, first_claim), lag(created) OVER w AS previous_created,
    lag(doc_numbers) OVER w AS previous_numbers,
    lag(amount) OVER w AS previous_amount, lag(still_open) OVER w AS previous_open,
    lag(still_open) OVER w > 0.01 AS previous_is_open, first_claim AS claim_id
FROM batches
WINDOW w AS (PARTITION BY vessel_key, bl_date, doc_type ORDER BY created)
QUALIFY repeated_amounts > 0
