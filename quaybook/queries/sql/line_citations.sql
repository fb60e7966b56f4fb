-- Each note number that a line cites, with the position of its first mention.
WITH split_up AS (SELECT row_id, regexp_extract_all(cited_text, '[\pL\pN_]+') AS words FROM tidy_tracker),
mentions AS (SELECT row_id, unnest(words) AS cited_no, generate_subscripts(words, 1) AS word_no FROM split_up)
SELECT row_id, cited_no, min(word_no) AS word_no FROM mentions WHERE regexp_full_match(cited_no, '9\d{7,9}')
    GROUP BY ALL
