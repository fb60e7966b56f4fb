WITH RECURSIVE walk(basis, step, remaining) AS (
    SELECT basis, step, (SELECT sum(amount) FROM open_items) FROM sales_months WHERE step = 1
    UNION ALL
    SELECT basis, step + 1, remaining - sold FROM walk JOIN sales_months USING (basis, step) WHERE remaining > 0
        AND sold > 0
), used AS (
    SELECT basis, strftime(month_end, '%Y-%m') AS sales_month, sold::DECIMAL(28, 2) AS sales_amount,
        (day(month_end) * least(1, remaining / sold))::DOUBLE AS days_counted,
        greatest(remaining - sold, 0)::DECIMAL(28, 2) AS uncovered
    FROM walk JOIN sales_months USING (basis, step) WHERE remaining > 0 AND sold > 0
)
SELECT *, round((sum(days_counted) OVER (PARTITION BY basis))::DECIMAL(28, 9), 1)::DOUBLE AS dso FROM used
