WITH parsed AS (
    SELECT row_id,
        [try_strptime(d, '%d/%m/%Y')::DATE FOR d IN regexp_extract_all(bl_text, '\d{1,2}/\d{1,2}/\d{4}')
            IF NOT ends_with(d, '0000')] AS days,
        try_strptime(if(starts_with(bl_text, '0000'), '', regexp_extract(bl_text, '^\d{4}-\d{2}-\d{2}')),
            '%Y-%m-%d')::DATE AS iso,
        regexp_replace(amount_text, '[ \x{202F}]', '', 'g').replace(',', '.') AS number
    FROM tidy_tracker
)
SELECT row_id, vessel_key, client_key,
    coalesce(list_min(days), iso) AS bl_start,
    coalesce(list_max(days), iso) AS bl_end,
    if(regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)'), try_cast(number AS DECIMAL(18, 2)), NULL) AS amount
FROM claim_tracker t
JOIN parsed USING (row_id)
JOIN vessel_names v ON v.vessel IS NOT DISTINCT FROM t.vessel
JOIN client_spellings c ON c.client IS NOT DISTINCT FROM t.client
