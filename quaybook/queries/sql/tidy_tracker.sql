-- The tracker's text, cleaned and trimmed.
SELECT row_id,
    regexp_replace(regexp_replace(
        COLUMNS('^(vessel|bl_text|claim_type|amount_text|cited_text|status_text|delivery_mode|client|sales_region)$'),
        '$DEBRIS', '', 'g'), '$PADDING', '', 'g')
FROM claim_tracker
