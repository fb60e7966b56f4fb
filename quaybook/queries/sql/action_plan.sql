-- The wording of each action is left out.
SELECT action_no,
    if(action_no = 5, coalesce(sum(abs(gap)), 0), any_value(s.amount))::DECIMAL(28, 2) AS amount,
    if(covered IS NULL, NULL, count(claim_id)) AS claims,
    if(shown IS NULL, NULL, coalesce(array_to_string(
        (list(vessels ORDER BY open_amount DESC, claim_id) FILTER (claim_id IS NOT NULL))[1:shown], ', '), ''))
            AS first_vessels
FROM (VALUES
    (1, 'to_confirm', ['T2'], NULL), (2, NULL, NULL, NULL), (3, 'certain', ['T4', 'T5'], 2),
    (4, 'time_bar_risk', ['T1b'], NULL),
    (5, NULL, ['T3'], 3), (6, 'in_progress', NULL, NULL), (7, NULL, NULL, NULL), (8, 'payable_to_settle', NULL, NULL),
    (9, NULL, NULL, NULL)
) AS a(action_no, scenario, covered, shown)
LEFT JOIN recovery_scenarios s USING (scenario)
LEFT JOIN leakage_facts ON list_contains(covered, leakage_type)
GROUP BY action_no, covered, shown
