-- The ledger's text, cleaned and trimmed.
SELECT row_id,
    regexp_replace(regexp_replace(
        COLUMNS('^(doc_no|doc_type|client|entity|sales_region|imo)$'), '$DEBRIS', '', 'g'), '$PADDING', '', 'g')
FROM ledger_notes
