-- Each note number that a claim cites, with its first mention.
SELECT claim_id, cited_no,
    min([row_id, word_no]) AS mention FROM claim_lines JOIN line_citations USING (row_id) GROUP BY ALL
