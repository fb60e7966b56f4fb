-- Divisions are done on whole numbers, as sign(a) * ((2|a| + b) // 2b), to stay exact.
WITH calls AS (
    SELECT *, (quantity::DECIMAL(38, 4) * 24000000)::HUGEINT AS tonnage,
        nullif((daily_rate::DECIMAL(38, 4) * 10000)::HUGEINT, 0) AS pace,
        date_diff('microsecond', started_at,
            ended_at) - (coalesce(excepted_hours, 0)::DECIMAL(38, 4) * 3600000000)::HUGEINT AS micros
    FROM port_calls
)
SELECT row_id,
    coalesce(allowed_hours,
        (sign(tonnage) * sign(pace) * ((2 * abs(tonnage) + abs(pace)) // (2 * abs(pace))))::DECIMAL(28,
            0) * 0.01)::DECIMAL(28, 4) AS allowed,
    coalesce(round(used_hours, 2),
        (sign(micros) * ((abs(micros) + 18000000) // 36000000))::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS counted,
    round(counted - allowed, 2)::DECIMAL(28, 2) AS excess,
    CASE sign(excess) WHEN 1 THEN 'DEMURRAGE' WHEN -1 THEN 'DESPATCH' WHEN 0 THEN 'ON_TIME' END AS outcome,
    ((((abs(excess) * 10000)::HUGEINT + 12) // 24)::DECIMAL(28, 0) * 0.0001)::DECIMAL(28, 4) AS excess_days,
    round(CASE outcome WHEN 'ON_TIME' THEN 0 WHEN 'DEMURRAGE' THEN excess_days * demurrage_rate
        ELSE excess_days * coalesce(despatch_rate, demurrage_rate * 0.5) END, 2)::DECIMAL(28, 2) AS computed
FROM calls
