WITH notes AS (
    SELECT claim_id, min(created) AS first_created, min(paid_date) AS first_paid, min(due_date) AS first_due,
        min(days_to_issue) AS days_to_issue, min(days_to_pay) AS days_to_pay, max(overdue_days) AS overdue_days,
        arg_max(overdue_bucket, overdue_days) AS overdue_bucket
    FROM document_delays JOIN ledger_notes USING (row_id) GROUP BY ALL
)
SELECT claim_id, freight_paid, freight_date, notes.* EXCLUDE (claim_id)
FROM claim_keys LEFT JOIN voyage_freight USING (vessel_key, bl_start) LEFT JOIN notes USING (claim_id)
