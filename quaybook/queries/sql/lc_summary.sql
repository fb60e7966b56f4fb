WITH letters AS (
    SELECT s.*, alert, is_active, amount, fees,
        coalesce(regexp_replace(issuing_bank, '$DEBRIS', '', 'g'), '') AS bank,
        coalesce(regexp_replace(client, '$DEBRIS', '', 'g'), '') AS applicant
    FROM credit_letters JOIN lc_stages s USING (row_id) JOIN lc_monitoring USING (row_id)
), sums AS (
    SELECT
        CASE WHEN grouping(bank) = 0 THEN 'ISSUING_BANK' WHEN grouping(applicant) = 0 THEN 'CLIENT'
            WHEN grouping(lc_stage) = 0 THEN 'LC_STAGE' WHEN grouping(alert) = 0 THEN 'ALERT' ELSE 'TOTAL' END
                AS dimension,
        concat(bank, applicant, lc_stage, alert) AS group_value, count(*) AS letters,
        count(*) FILTER (discrepancy_count > 0) AS discrepant_letters, count(*) FILTER (is_active) AS active_alerts,
        coalesce(sum(discrepancy_count), 0)::BIGINT AS discrepancy_count,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
        coalesce(sum(unpaid), 0)::DECIMAL(28, 2) AS unpaid, coalesce(sum(fees), 0)::DECIMAL(28, 2) AS fees,
        coalesce(sum(unpaid) FILTER (is_active), 0)::DECIMAL(28, 2) AS unpaid_at_risk,
        median(days_to_present::DOUBLE) AS median_days_to_present, median(days_to_pay::DOUBLE) AS median_days_to_pay,
        median(days_to_cash::DOUBLE) AS median_days_to_cash
    FROM letters GROUP BY GROUPING SETS (bank, applicant, lc_stage, alert, ())
)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY unpaid DESC, group_value) AS place FROM sums
