SELECT row_id, client_key, received, claimed, accepted,
    closed_date IS NOT NULL
        OR upper(t.status_text) IN ('CLOSED', 'CLÔTURÉ', 'CLOTURE', 'SETTLED', 'REJECTED', 'REJETÉ', 'PAID', 'RÉGLÉ')
            AS is_closed,
    if(is_closed, coalesce(closed_date, DATE '2026-09-30') - received, NULL)::INT AS handling_days,
    if(is_closed, NULL, DATE '2026-09-30' - received)::INT AS age_days,
    CASE WHEN age_days <= 30 THEN '0-30' WHEN age_days <= 60 THEN '31-60' WHEN age_days <= 90 THEN '61-90'
        WHEN age_days <= 180 THEN '91-180' WHEN age_days > 180 THEN 'OVER_180' END AS age_bucket,
    CASE WHEN age_days > 30 THEN 'OPEN_LATE' WHEN handling_days > 30 THEN 'CLOSED_LATE' ELSE 'ON_TIME' END
        AS sla_status,
    if(claimed > 0, coalesce(accepted, 0) / claimed, NULL)::DOUBLE AS acceptance
FROM complaints k JOIN tidy_complaints t USING (row_id)
    JOIN client_spellings c ON c.client IS NOT DISTINCT FROM k.client
