WITH still_open AS (FROM claim_facts WHERE billing_status IN ('UNCOLLECTED', 'PARTIAL')),
entries AS (
    SELECT 'CLIENT' AS section, client_names AS group_value, 0 AS tie, * FROM still_open
    UNION ALL SELECT 'CLAIM', claim_id::VARCHAR, claim_id, * FROM still_open
)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY sum(entries.open_amount) DESC, tie, group_value)
    AS place,
    group_value, count(*) AS claims, sum(billed)::DECIMAL(28, 2) AS billed, sum(collected)::DECIMAL(28, 2) AS collected,
    sum(open_amount)::DECIMAL(28, 2) AS open_amount
FROM entries GROUP BY section, group_value, tie
QUALIFY place <= 5
