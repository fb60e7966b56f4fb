SELECT row_id, row_number() OVER (ORDER BY sla_status = 'CLOSED_LATE', s.received, row_id) AS place, complaint_no,
    client_key,
    sla_status, s.received, coalesce(age_days, handling_days) AS elapsed_days, s.claimed
FROM complaint_sla s JOIN complaints USING (row_id) WHERE sla_status IN ('OPEN_LATE', 'CLOSED_LATE')
