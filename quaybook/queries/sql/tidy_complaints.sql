-- The complaints' codes, cleaned and trimmed; null becomes ''.
SELECT row_id,
    coalesce(regexp_replace(regexp_replace(COLUMNS('status_text|complaint_type|handler_name'), '$DEBRIS', '', 'g'),
        '$PADDING', '', 'g'), '')
FROM complaints
