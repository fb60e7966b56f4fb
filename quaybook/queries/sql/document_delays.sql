WITH timed AS (
    SELECT row_id, d.doc_no, open_amount, doc_row_id IS NOT NULL AS is_matched, claim_id,
        (created - d.bl_date)::INT AS days_to_issue, (paid_date - created)::INT AS days_to_pay,
        if(open_amount > 0.01, as_of - due_date, NULL)::INT AS overdue_days
    FROM ledger_preparation d
    JOIN ledger_notes USING (row_id)
    LEFT JOIN (SELECT doc_row_id, max(claim_id) FILTER (is_retained) AS claim_id FROM document_matching GROUP BY ALL)
        ON doc_row_id = row_id
)
SELECT timed.*, overdue_bucket FROM timed LEFT JOIN overdue_buckets ON overdue_days BETWEEN low AND high
