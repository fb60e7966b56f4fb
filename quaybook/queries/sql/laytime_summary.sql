SELECT CASE WHEN grouping(outcome) = 0 THEN 'OUTCOME' WHEN grouping(audit_check) = 0 THEN 'AUDIT_CHECK'
    ELSE 'TOTAL' END AS dimension,
    concat(outcome, audit_check) AS group_value, count(*) AS calls,
    count(*) FILTER (audit_check IN ('OVER', 'UNDER')) AS mismatched, count(missing_input) AS incomplete,
    coalesce(sum(computed) FILTER (outcome = 'DEMURRAGE'), 0)::DECIMAL(28, 2) AS demurrage,
    coalesce(sum(computed) FILTER (outcome = 'DESPATCH'), 0)::DECIMAL(28, 2) AS despatch,
    coalesce(sum(abs(stated)), 0)::DECIMAL(28, 2) AS stated, sum(gap)::DECIMAL(28, 2) AS gap
FROM laytime_audit GROUP BY GROUPING SETS (outcome, audit_check, ())
