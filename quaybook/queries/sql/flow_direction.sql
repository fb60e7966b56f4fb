WITH claims AS (
    SELECT *, upper(claim_types) AS wording,
        CASE WHEN debits <> 0 AND credits = 0 THEN 'RECEIVABLE' WHEN credits <> 0 AND debits = 0 THEN 'PAYABLE'
            ELSE 'UNDETERMINED' END AS by_sign
    FROM claim_facts JOIN family_settings ON true
)
SELECT claim_id, incoterm,
    CASE WHEN type_key = 'ZDP/ZDS' OR (contains(wording, '/') AND contains(wording, 'DEM')
        AND contains(wording, 'DESP')) THEN 'MIXED'
        WHEN contains(wording, 'DEMURRAGE') THEN if(incoterm = 'FOB', 'PAYABLE', 'RECEIVABLE')
        WHEN regexp_matches(wording, 'DESPATCH|DISPATCH') THEN if(incoterm = 'FOB', 'RECEIVABLE', 'PAYABLE')
        WHEN regexp_matches(wording, 'DISCOUNT|REMISE') THEN 'PAYABLE'
        WHEN regexp_matches(wording, 'PRICE ADJ|AJUSTEMENT') THEN by_sign
        WHEN contains(wording, 'CLAIM') THEN 'PAYABLE'
        WHEN contains(wording, 'LC CHARGE') THEN 'RECEIVABLE'
        WHEN contains(wording, 'MARGIN SHARE') THEN 'PAYABLE'
        WHEN contains(wording, 'DEAD FREIGHT') THEN 'RECEIVABLE'
        WHEN regexp_matches(wording, 'TROP PERCU|VIREMENT') THEN 'PAYABLE'
        WHEN len([word FOR word IN more_receivables IF contains(wording, word)]) > 0 THEN 'RECEIVABLE'
        ELSE by_sign END AS direction
FROM claims
