SELECT row_id, outcome, computed, stated, (abs(stated) - computed)::DECIMAL(28, 2) AS gap,
    CASE WHEN stated IS NULL THEN 'NO_AMOUNT' WHEN computed IS NULL THEN 'INCOMPLETE'
        WHEN abs(gap) <= 1 OR abs(gap) * 200 <= abs(computed) THEN 'OK' WHEN gap > 0 THEN 'OVER' ELSE 'UNDER' END
            AS audit_check,
    CASE WHEN allowed IS NULL THEN 'ALLOWANCE' WHEN counted IS NULL THEN 'TIME' WHEN demurrage_rate IS NULL
        THEN 'RATE' END AS missing_input
FROM port_calls JOIN laytime_calculation USING (row_id)
