SELECT line_id, len(regexp_extract_all(line, '[^\t-\r \x85\pZ]+'))::INT AS n_words,
    row_number() OVER (ORDER BY line_id) - 1 AS input_position,
    row_number() OVER (ORDER BY n_words DESC, line_id) - 1 AS sorted_position
FROM parallel_lines WHERE side = 'source'
