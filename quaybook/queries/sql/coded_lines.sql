-- The lines of the chosen families with all their codes; expected is null where any note type will do.
SELECT row_id, file_rank, vessel_key, bl_start, bl_end, amount,
    coalesce(upper(t.claim_type), '') AS upper_type,
    list_sort(list_distinct([n.code FOR n IN note_types IF contains(upper(t.claim_type), n.keyword)])) AS codes,
    if(len(codes) > 0, array_to_string(codes, '/'), upper_type) AS type_key,
    [n.code FOR n IN note_types] AS known_codes,
    if((trust_spelled_types OR len(codes) > 0) AND list_has_all(known_codes, split(type_key, '/'))
        AND list_sort(list_distinct(split(type_key, '/'))) = split(type_key, '/'),
        split(type_key, '/'), NULL) AS expected,
    coalesce(upper(t.status_text), '') AS status,
    CASE WHEN contains(status, 'NOT YET') THEN 'NOT_STARTED' WHEN contains(status, 'PENDING') THEN 'PENDING'
        WHEN contains(status, 'PAID') THEN 'PAID' WHEN contains(status, 'CLOSED') THEN 'CLOSED' ELSE status END
            AS line_status,
    CASE WHEN bl_start IS NULL THEN 'BAD_DATE' WHEN bl_start >= DATE '2024-01-01' THEN 'IN_SCOPE'
        ELSE 'BEFORE_START' END AS line_scope
FROM claim_tracker written
JOIN tidy_tracker t USING (row_id)
JOIN tracker_cleansing USING (row_id)
JOIN family_settings ON regexp_matches(upper(written.sheet), sheets)
WHERE written.vessel IS NOT NULL
