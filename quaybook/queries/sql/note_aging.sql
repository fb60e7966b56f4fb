WITH aged AS (FROM document_delays WHERE claim_id IS NOT NULL AND overdue_bucket IS NOT NULL)
SELECT overdue_bucket, count(row_id) AS doc_count, coalesce(sum(open_amount), 0)::DECIMAL(28, 2) AS open_amount,
    (SELECT coalesce(sum(a.open_amount) FILTER (a.overdue_days > 90) / sum(a.open_amount), 0) FROM aged a)::DOUBLE
        AS share_over_90
FROM overdue_buckets LEFT JOIN aged USING (overdue_bucket) GROUP BY overdue_bucket
