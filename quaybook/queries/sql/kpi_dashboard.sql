WITH figures AS (
    SELECT 'CLAIMS' AS domain_name, name AS indicator_name, value::DOUBLE AS figure
    FROM (UNPIVOT (FROM value_chain) ON claims, claimed, billing_rate, collection_rate, failed_controls)
    UNION ALL SELECT 'CLAIMS', scenario, amount
    FROM recovery_scenarios WHERE scenario IN ('certain', 'time_bar_risk', 'to_confirm', 'payable_to_settle')
    UNION ALL SELECT 'CLAIMS', measure_name,
        median_days FROM delay_statistics WHERE bl_year = 'ALL' AND measure_name <> 'unstarted_age'
    UNION ALL SELECT 'ORDER_TO_CASH', name, value FROM (FROM order_to_cash_summary WHERE dimension = 'TOTAL')
        UNPIVOT INCLUDE NULLS (value FOR name
            IN (cargoes, invoiced, balance, not_invoiced, median_days_to_invoice, median_days_to_pay))
    UNION ALL SELECT 'AGING', name, value FROM receivables_summary
        UNPIVOT INCLUDE NULLS (value FOR name IN (debits, net, dso, share_over_90, dunning_items, dunning_amount))
    UNION ALL SELECT 'LC', name, value FROM (FROM lc_summary WHERE dimension = 'TOTAL')
        UNPIVOT INCLUDE NULLS (value FOR name IN (
            letters, unpaid, active_alerts, discrepant_letters, fees, median_days_to_present, median_days_to_pay))
    UNION ALL SELECT 'COMPLAINTS', name, value FROM (FROM complaint_summary WHERE dimension = 'TOTAL')
        UNPIVOT INCLUDE NULLS (value FOR name
            IN (complaint_count, backlog, claimed, acceptance_rate, median_handling_days, late))
    UNION ALL SELECT 'LAYTIME', name, value FROM (FROM laytime_summary WHERE dimension = 'TOTAL')
        UNPIVOT INCLUDE NULLS (value FOR name IN (calls, demurrage, despatch, gap, mismatched))
)
SELECT '2026-09' AS kpi_month, *,
    CASE WHEN regexp_matches(indicator_name, 'days|^dso') THEN 'days'
        WHEN regexp_matches(indicator_name, '_rate|^share') THEN '%'
        WHEN indicator_name IN ('claimed', 'certain', 'time_bar_risk', 'to_confirm', 'payable_to_settle', 'invoiced',
            'balance',
            'debits', 'net', 'dunning_amount', 'unpaid', 'fees', 'demurrage', 'despatch', 'gap') THEN 'USD'
        ELSE 'count' END AS unit
FROM figures
