-- Works in whole numbers: each figure is a fraction top / bottom, taken to the nearest day, halves to even.
WITH notes AS (
    SELECT unnest(['days_to_issue', 'days_to_pay']) AS measure_name, unnest([days_to_issue, days_to_pay]) AS delay,
        bl_date
    FROM document_delays JOIN ledger_preparation USING (row_id) WHERE claim_id IS NOT NULL
), entries AS (
    SELECT measure_name, unnest(['ALL', year(bl_date)::VARCHAR]) AS bl_year, delay FROM notes
    UNION ALL SELECT 'unstarted_age', 'ALL', age_days FROM leakage_facts WHERE leakage_type IN ('T1', 'T1b')
    UNION ALL SELECT unnest(['days_to_issue', 'days_to_pay', 'unstarted_age']), 'ALL', NULL
), samples AS (
    SELECT measure_name, bl_year, count(delay) AS n,
        list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS v FROM entries GROUP BY ALL
), fractions AS (
    SELECT measure_name, bl_year, n, unnest(['mean', 'median', 'p90']) AS figure,
        unnest([nullif(n, 0), 10, 10]) AS bottom,
        unnest([list_sum(v)::BIGINT] || [v[p * (n - 1) // 10 + 1] * (10 - p * (n - 1) % 10)
            + coalesce(v[p * (n - 1) // 10 + 2], 0) * (p * (n - 1) % 10) FOR p IN [5, 9]]) AS top
    FROM samples
), whole AS (
    SELECT *, abs(top) // bottom AS below, 2 * (abs(top) % bottom) AS rest,
        (sign(top) * (below + (rest > bottom OR (rest = bottom AND below % 2 = 1))::INT))::INT AS whole_days
    FROM fractions
)
SELECT measure_name, bl_year, n AS value_count, max(whole_days) FILTER (figure = 'mean') AS mean_days,
    max(whole_days) FILTER (figure = 'median') AS median_days, max(whole_days) FILTER (figure = 'p90') AS p90_days
FROM whole GROUP BY ALL
