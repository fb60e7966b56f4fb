-- The price adjustment family, whose claims accept notes of any type.
SELECT '^(PRICE ADJ|DISCOUNT|REMISE|CLAIM)' AS sheets,
    []::STRUCT(keyword VARCHAR, code VARCHAR)[] AS note_types,
    []::VARCHAR[] AS more_receivables, true AS trust_spelled_types
