WITH nearest AS (
    SELECT claim_id, cited_no,
        min(doc_no) FILTER (CASE WHEN length(doc_no) = length(cited_no) THEN hamming(doc_no, cited_no) = 1 END)
            AS probable_no
    FROM claim_facts JOIN claim_citations USING (claim_id) JOIN ledger_preparation USING (vessel_key)
    WHERE cited_listed > cited_found
    GROUP BY ALL HAVING NOT bool_or(doc_no = cited_no)
)
SELECT claim_id, cited_no, probable_no, sum(abs(amount))::DECIMAL(28, 2) AS probable_amount
FROM nearest JOIN ledger_preparation ON doc_no = probable_no GROUP BY ALL
