WITH undocumented AS (FROM claim_facts WHERE billing_status = 'NOT_BILLED' AND claim_status IN ('PAID', 'PENDING')),
entries AS (
    SELECT 'CLIENT' AS section, client_names AS group_value, 0 AS tie, * FROM undocumented
    UNION ALL SELECT 'REGION', regions, 0, * FROM undocumented
    UNION ALL SELECT 'CLAIM', claim_id::VARCHAR, claim_id, * FROM undocumented
)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY sum(entries.claimed) DESC, tie, group_value) AS place,
    group_value, count(*) AS claims, count(*) FILTER (cited_numbers <> '') AS citing,
    sum(claimed)::DECIMAL(28, 2) AS claimed,
    max(nullif(split_part(cited_numbers, ' ; ', 1), '')) FILTER (section = 'CLAIM') AS first_cited
FROM entries GROUP BY section, group_value, tie
QUALIFY section = 'REGION' OR place <= if(section = 'CLIENT', 8, 3)
