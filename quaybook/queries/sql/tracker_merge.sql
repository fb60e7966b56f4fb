SELECT row_id, file_rank, vessel_key, bl_start, upper_type AS claim_type, amount,
    bool_or(file_rank <> 1) OVER copies AS in_secondary
FROM coded_lines
WINDOW copies AS (PARTITION BY vessel_key, bl_start, upper_type, amount)
QUALIFY file_rank = 1 OR row_number() OVER (copies ORDER BY file_rank <> 1, file_rank, row_id) = 1
