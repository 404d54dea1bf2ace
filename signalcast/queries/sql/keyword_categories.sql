SELECT term_id, category, (row_number() OVER (PARTITION BY category ORDER BY term_id))::INT AS term_no,
       term, keyword, keyword_index
FROM keyword_terms JOIN keyword_list ON keyword = lower(term)
