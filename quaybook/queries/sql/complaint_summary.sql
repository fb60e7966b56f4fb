SELECT
    CASE WHEN grouping(complaint_type) = 0 THEN 'COMPLAINT_TYPE' WHEN grouping(handler_name) = 0 THEN 'HANDLER_NAME'
        WHEN grouping(client_key) = 0 THEN 'CLIENT' WHEN grouping(received_month) = 0 THEN 'MONTH'
        WHEN grouping(age_bucket) = 0 THEN 'AGE_BUCKET' ELSE 'TOTAL' END AS dimension,
    concat(complaint_type, handler_name, client_key, received_month, age_bucket) AS group_value,
    count(*) AS complaint_count, count(*) FILTER (NOT is_closed) AS backlog,
    count(*) FILTER (sla_status = 'OPEN_LATE') AS open_late,
    count(*) FILTER (sla_status = 'CLOSED_LATE') AS closed_late, open_late + closed_late AS late,
    coalesce(sum(claimed), 0)::DECIMAL(28, 2) AS claimed, coalesce(sum(accepted), 0)::DECIMAL(28, 2) AS accepted,
    coalesce(sum(claimed) FILTER (NOT is_closed), 0)::DECIMAL(28, 2) AS open_claimed,
    CASE WHEN sum(claimed) <> 0 THEN coalesce(sum(accepted), 0) / sum(claimed) WHEN dimension <> 'TOTAL'
        THEN 0 END::DOUBLE AS acceptance_rate,
    median(handling_days::DOUBLE) AS median_handling_days, median(age_days::DOUBLE) AS median_age_days
FROM (SELECT *, strftime(received, '%Y-%m') AS received_month FROM complaint_sla JOIN tidy_complaints USING (row_id))
GROUP BY GROUPING SETS (complaint_type, handler_name, client_key, received_month, age_bucket, ())
