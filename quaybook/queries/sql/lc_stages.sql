WITH letters AS (
    SELECT * EXCLUDE (status_text, discrepancies),
        regexp_replace(regexp_replace(COLUMNS('status_text|discrepancies'), '$DEBRIS', '', 'g'), '$PADDING', '', 'g')
    FROM credit_letters
)
SELECT row_id,
    CASE WHEN paid_date IS NOT NULL OR upper(status_text) IN ('PAID', 'PAYÉ', 'SETTLED', 'CLOSED', 'CLÔTURÉ', 'RÉGLÉ')
        THEN 'SETTLED'
        WHEN presented IS NOT NULL THEN 'PRESENTED' WHEN bl_date IS NOT NULL THEN 'SHIPPED' ELSE 'OPEN' END AS lc_stage,
    if(lc_stage = 'SETTLED', 0, amount)::DECIMAL(18, 2) AS unpaid,
    CASE WHEN coalesce(discrepancies, '') IN ('', 'nan', 'NONE', 'NIL') THEN 0
        WHEN regexp_full_match(regexp_replace(discrepancies, '\.', ''), '\d+') THEN floor(discrepancies::DOUBLE)::BIGINT
        ELSE len([piece FOR piece IN split(discrepancies, ';') IF NOT regexp_full_match(piece, '$SPACE*')]) END
            AS discrepancy_count,
    (expiry - DATE '2026-09-30')::INT AS days_to_expiry, (presented - bl_date)::INT AS days_to_present,
    (paid_date - presented)::INT AS days_to_pay, (paid_date - bl_date)::INT AS days_to_cash,
    (bl_date > latest_shipment) IS TRUE AS shipped_late, (presented > expiry) IS TRUE AS presented_late
FROM letters
