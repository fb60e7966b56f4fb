SELECT CASE WHEN grouping(leakage_type) = 0 THEN 'LEAKAGE_TYPE' WHEN grouping(direction) = 0 THEN 'DIRECTION'
        ELSE 'TOTAL' END AS dimension,
    concat(leakage_type, incoterm || '/' || direction) AS group_value, count(*) AS claims,
    coalesce(sum(claimed), 0)::DECIMAL(28, 2) AS claimed, coalesce(sum(billed), 0)::DECIMAL(28, 2) AS billed,
    coalesce(sum(collected), 0)::DECIMAL(28, 2) AS collected, coalesce(sum(exposed), 0)::DECIMAL(28, 2) AS exposed,
    coalesce(sum(receivable), 0)::DECIMAL(28, 2) AS receivable, coalesce(sum(payable), 0)::DECIMAL(28, 2) AS payable,
    coalesce(sum(claimed) / (SELECT nullif(sum(k.claimed), 0) FROM claim_keys k), 0)::DOUBLE AS claimed_share
FROM leakage_facts GROUP BY GROUPING SETS (leakage_type, (incoterm, direction), ())
