SELECT row_id, upper_type AS claim_type, type_key, line_status,
    coalesce((SELECT string_agg(cited_no, ' ; ' ORDER BY word_no) FROM line_citations c WHERE c.row_id = l.row_id), '')
        AS cited_numbers,
    line_scope
FROM coded_lines l
