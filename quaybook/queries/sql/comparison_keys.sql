-- Every value that a comparison uses as a key, with its normal form.
WITH written AS (
    SELECT unnest([vessel, client, bl_text]) AS written FROM claim_tracker
    UNION SELECT unnest([vessel, client, bl_date::VARCHAR]) FROM ledger_notes
    UNION SELECT invoice_no FROM credit_letters UNION SELECT invoice_no FROM invoices
), dated AS (
    SELECT written, [d FOR d IN [try_strptime(regexp_extract(written, '^\d{4}-\d{2}-\d{2}'), '%Y-%m-%d'),
        try_strptime(regexp_extract(written, '\d{1,2}/\d{1,2}/\d{4}'), '%d/%m/%Y')] IF year(d) > 0][1] AS moment
    FROM written
)
SELECT written,
    CASE WHEN written IS NULL THEN '' WHEN regexp_full_match(written, '\d+\.0') THEN left(written, -2)
        WHEN moment IS NOT NULL THEN strftime(moment, '%Y-%m-%d')
        ELSE trim(regexp_replace(upper(written), '[^A-Z0-9]+', ' ', 'g')) END AS normal
FROM dated
