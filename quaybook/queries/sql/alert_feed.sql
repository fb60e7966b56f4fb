SELECT 'CLAIMS' AS domain_name, 'CONTROL_' || control_no AS alert, violations AS case_count,
    NULL::DECIMAL(28, 2) AS amount
FROM integrity_controls WHERE NOT passed
UNION ALL SELECT 'ORDER_TO_CASH', alert, count(*), NULL FROM order_to_cash WHERE alert IS NOT NULL GROUP BY alert
UNION ALL SELECT 'LC', alert, count(*), NULL FROM lc_monitoring WHERE is_active GROUP BY alert
UNION ALL SELECT 'COMPLAINTS', sla_status, count(*), NULL FROM sla_breaches GROUP BY sla_status
UNION ALL SELECT 'AGING', 'DUNNING', count(*), sum(amount)::DECIMAL(28, 2) FROM dunning_list HAVING count(*) > 0
