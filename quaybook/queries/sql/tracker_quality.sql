SELECT count(*) FILTER (regexp_full_match(t.amount_text, '\d+,\d\d|-?\d{1,3}([ \x{202F}]\d{3})+([,.]\d+)?'))
    AS amounts_as_text,
    count(*) FILTER (contains(regexp_replace(w.bl_text, '$DEBRIS', '', 'g'), ' - ')) AS bl_ranges,
    count(*) FILTER (regexp_matches(regexp_replace(w.vessel, '$DEBRIS', '', 'g'), '$PADDING')) AS padded_vessels,
    count(*) FILTER (upper(t.status_text) NOT IN ('PAID', 'PENDING', 'NOT YET STARTED', 'CLOSED', 'NAN'))
        AS free_text_statuses,
    (SELECT count(*) FROM claim_keys WHERE line_count > 1) AS multi_line_claims,
    (SELECT count(DISTINCT vessels) FROM claim_keys WHERE claimed = 0) AS zero_amount_vessels,
    (SELECT count(DISTINCT vessels) FROM claim_facts WHERE match_method IN ('CITED_ONLY', 'KEY_PLUS_CITED'))
        AS multi_voyage_vessels
FROM tracker_merge JOIN claim_tracker w USING (row_id) JOIN tidy_tracker t USING (row_id)
