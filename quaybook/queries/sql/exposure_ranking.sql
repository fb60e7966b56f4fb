WITH entries AS (
    SELECT unnest(['CLIENT', 'REGION']) AS dimension,
        unnest([regexp_replace(upper(client_names), '$SPACE+', ' ', 'g'), regions]) AS group_value, *
    FROM leakage_facts
)
SELECT dimension, group_value, count(*) AS claims, count(*) FILTER (leakage_type = 'T2') AS undocumented_claims,
    count(*) FILTER (leakage_type IN ('T4', 'T5')) AS uncollected_claims, sum(claimed)::DECIMAL(28, 2) AS claimed,
    sum(billed)::DECIMAL(28, 2) AS billed, sum(collected)::DECIMAL(28, 2) AS collected,
    sum(open_amount)::DECIMAL(28, 2) AS open_amount, sum(exposed)::DECIMAL(28, 2) AS exposed,
    coalesce(sum(billed) / nullif(sum(claimed), 0), 0)::DOUBLE AS billing_rate,
    row_number() OVER (PARTITION BY dimension ORDER BY sum(entries.exposed) DESC, group_value) AS place
FROM entries GROUP BY dimension, group_value
