WITH RECURSIVE lone AS (
    SELECT name_key, date_key::DATE AS bl, any_value(side) AS side
    FROM key_collapse WHERE regexp_full_match(date_key, '\d{4}-\d{2}-\d{2}') GROUP BY name_key,
        date_key HAVING count(*) = 1
), walk(name_key, waiting, unused, bl, taken) AS (
    SELECT name_key, list(bl ORDER BY bl) FILTER (side = 'LEFT'), list(bl) FILTER (side = 'RIGHT'), NULL::DATE,
        NULL::DATE
    FROM lone GROUP BY name_key
    UNION ALL
    SELECT name_key, waiting[2:], [r FOR r IN unused IF r IS DISTINCT FROM choice], waiting[1], choice
    FROM (SELECT *, list_min([r FOR r IN unused IF abs(r - waiting[1]) <= 3]) AS choice FROM walk
        WHERE len(waiting) > 0)
), lefts AS (
    SELECT k.*, taken IS NOT NULL AS is_near, coalesce(taken::VARCHAR, date_key) AS wanted
    FROM key_collapse k LEFT JOIN walk w ON w.name_key = k.name_key AND w.bl::VARCHAR = k.date_key WHERE side = 'LEFT'
)
SELECT coalesce(l.name_key, r.name_key) AS name_key, coalesce(l.date_key, r.date_key) AS date_key,
    r.date_key AS right_date_key,
    CASE WHEN r.side IS NULL THEN 'LEFT_ONLY' WHEN l.side IS NULL THEN 'RIGHT_ONLY' WHEN is_near THEN 'MATCHED_NEAR'
        ELSE 'MATCHED' END AS match_status,
    l.row_count AS left_rows, r.row_count AS right_rows, abs(l.total) AS left_amount, abs(r.total) AS right_amount,
    (left_amount - right_amount)::DECIMAL(28, 2) AS gap,
    CASE WHEN abs(gap) <= 1 OR abs(gap) * 200 <= left_amount THEN 'OK' WHEN gap IS NOT NULL THEN 'GAP' END
        AS amount_check
FROM lefts l FULL JOIN (FROM key_collapse WHERE side = 'RIGHT') r ON r.name_key = l.name_key AND r.date_key = wanted
