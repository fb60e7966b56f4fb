WITH RECURSIVE sides AS (
    SELECT 'LEFT' AS side, row_id, vessel, client, bl_text AS bl, amount
    FROM claim_tracker JOIN tracker_cleansing USING (row_id)
    UNION ALL SELECT 'RIGHT', row_id, vessel, client, bl_date::VARCHAR, amount FROM ledger_notes
), keyed AS (
    SELECT side, row_id, abs(amount) AS amount, n.normal AS name_key, p.normal AS party_key, d.normal AS date_key
    FROM sides s
    JOIN comparison_keys n ON n.written IS NOT DISTINCT FROM s.vessel
    JOIN comparison_keys p ON p.written IS NOT DISTINCT FROM s.client
    JOIN comparison_keys d ON d.written IS NOT DISTINCT FROM s.bl
), lone AS (
    SELECT side, name_key, party_key, {'day': try_cast(date_key AS DATE), 'id': row_id} AS entry
    FROM keyed WHERE regexp_full_match(date_key, '\d{4}-\d{2}-\d{2}')
    QUALIFY count(DISTINCT side) OVER (PARTITION BY name_key, party_key, date_key) = 1
), walk(waiting, unused, left_id, right_id) AS (
    SELECT list_sort(list(entry) FILTER (side = 'LEFT')), list_sort(list(entry) FILTER (side = 'RIGHT')),
        NULL::BIGINT, NULL::BIGINT
    FROM lone GROUP BY name_key, party_key
    UNION ALL
    SELECT waiting[2:], [r FOR r IN unused IF r.id IS DISTINCT FROM choice], waiting[1].id, choice
    FROM (SELECT *, [r.id FOR r IN unused IF abs(r.day - waiting[1].day) <= 3][1] AS choice FROM walk
        WHERE len(waiting) > 0)
), lefts AS (FROM keyed WHERE side = 'LEFT'), rights AS (FROM keyed WHERE side = 'RIGHT'), pairs AS (
    SELECT left_id, right_id, 'MATCHED_NEAR' AS status FROM walk WHERE right_id IS NOT NULL
    UNION ALL SELECT l.row_id, r.row_id, 'MATCHED' FROM lefts l JOIN rights r USING (name_key, party_key, date_key)
)
SELECT coalesce(l.name_key, r.name_key) AS name_key, coalesce(l.party_key, r.party_key) AS party_key,
    coalesce(l.date_key, r.date_key) AS date_key, r.date_key AS right_date_key,
    coalesce(status, l.side || '_ONLY', 'RIGHT_ONLY') AS match_status, l.row_id AS left_row_id,
    r.row_id AS right_row_id, l.amount AS left_amount, r.amount AS right_amount,
    (l.amount::DECIMAL(28, 2) - r.amount)::DECIMAL(28, 2) AS gap,
    CASE WHEN abs(gap) <= 1 OR abs(gap) * 200 <= l.amount THEN 'OK' WHEN status IS NOT NULL THEN 'GAP' END
        AS amount_check
FROM lefts l LEFT JOIN pairs ON left_id = l.row_id FULL JOIN rights r ON r.row_id = right_id
