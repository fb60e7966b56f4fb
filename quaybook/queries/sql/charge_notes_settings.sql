-- All families, with the additions of charge_notes.json.
SELECT '^(DEM|PRICE ADJ|DISCOUNT|REMISE|CLAIM)' AS sheets,
    [{'keyword': 'DEMURRAGE', 'code': 'ZDS'}, {'keyword': 'DESPATCH', 'code': 'ZDP'},
     {'keyword': 'DISPATCH', 'code': 'ZDP'}, {'keyword': 'LC CHARGE', 'code': 'ZL2'},
     {'keyword': 'DISCOUNT', 'code': 'ZG2'}] AS note_types,
    ['SHIFTING', 'DETENTION'] AS more_receivables, false AS trust_spelled_types
