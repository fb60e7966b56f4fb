WITH entries AS (
    SELECT unnest(['FILE_RANK', 'IN_SECONDARY', 'LINE_SCOPE']) AS dimension,
        unnest([m.file_rank::VARCHAR, in_secondary::VARCHAR, line_scope]) AS group_value, m.amount
    FROM tracker_merge m JOIN coded_lines USING (row_id)
    UNION ALL
    SELECT unnest(['DOC_TYPE', 'BL_YEAR', 'IS_MATCHED']),
        unnest([doc_type, year(bl_date)::VARCHAR, is_matched::VARCHAR]), amount
    FROM ledger_preparation JOIN document_delays USING (row_id)
)
SELECT dimension, group_value, count(*) AS row_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount FROM entries GROUP BY ALL
UNION ALL SELECT 'EXPORT', '', count(*), coalesce(sum(amount), 0)::DECIMAL(28, 2) FROM ledger_notes
