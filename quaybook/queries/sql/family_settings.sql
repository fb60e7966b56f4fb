-- The demurrage and despatch family.
SELECT '^DEM' AS sheets,
    [{'keyword': 'DEMURRAGE', 'code': 'ZDS'}, {'keyword': 'DESPATCH', 'code': 'ZDP'},
     {'keyword': 'DISPATCH', 'code': 'ZDP'}] AS note_types,
    []::VARCHAR[] AS more_receivables, true AS trust_spelled_types
