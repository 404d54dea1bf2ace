-- The distinct keywords with their positions from 0.
SELECT lower(term) AS keyword, (row_number() OVER (ORDER BY min(term_id)) - 1)::INT AS keyword_index
FROM keyword_terms WHERE term <> '' GROUP BY 1
