SELECT row_id, lc_no, lc_stage, unpaid, discrepancy_count, days_to_expiry,
    CASE WHEN lc_stage = 'SETTLED' THEN 'SETTLED'
        WHEN expiry < DATE '2026-09-30' AND presented IS NULL THEN 'EXPIRED'
        WHEN bl_date > latest_shipment THEN 'LATE_SHIPMENT'
        WHEN presented > expiry THEN 'LATE_PRESENTATION'
        WHEN presented IS NULL AND bl_date < DATE '2026-09-30' - 21 THEN 'PRESENTATION_OVERDUE'
        WHEN discrepancy_count > 0 THEN 'DISCREPANT'
        WHEN days_to_expiry BETWEEN 0 AND 15 THEN 'EXPIRING'
        WHEN presented < DATE '2026-09-30' - 10 THEN 'PAYMENT_DUE'
        WHEN bl_date IS NULL THEN 'AWAITING_SHIPMENT' END AS alert,
    (alert NOT IN ('SETTLED', 'AWAITING_SHIPMENT')) IS TRUE AS is_active
FROM credit_letters JOIN lc_stages USING (row_id)
