SELECT scenario, s.direction,
    coalesce(sum(if(scenario = 'probable', if(gap > 0, gap, 0), exposed)), 0)::DECIMAL(28, 2) AS amount
FROM (VALUES
    ('certain', 'RECEIVABLE', ['T4', 'T5']), ('probable', 'RECEIVABLE', ['T3']), ('to_confirm', 'RECEIVABLE', ['T2']),
    ('in_progress', 'RECEIVABLE', ['T1']), ('time_bar_risk', 'RECEIVABLE', ['T1b']),
    ('payable_undocumented', 'PAYABLE', ['T2']), ('payable_to_settle', 'PAYABLE', ['T1', 'T1b', 'T4', 'T5'])
) AS s(scenario, direction, covered)
LEFT JOIN leakage_facts c ON c.direction = s.direction AND list_contains(covered, leakage_type)
GROUP BY ALL
