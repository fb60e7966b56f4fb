SELECT age_bucket, count(claim_id) AS claims, coalesce(sum(claimed), 0)::DECIMAL(28, 2) AS claimed
FROM (VALUES ('0-90', 0, 90), ('91-180', 91, 180), ('181-365', 181, 365), ('OVER_365', 366, 10000))
    AS b(age_bucket, low, high)
LEFT JOIN leakage_facts ON leakage_type IN ('T1', 'T1b') AND age_days BETWEEN low AND high
GROUP BY ALL
