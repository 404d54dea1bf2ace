SELECT * FROM news_term_matrix
