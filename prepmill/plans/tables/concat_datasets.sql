SELECT *, row_number() OVER (ORDER BY source_no, id) - 1 AS position
FROM (
    SELECT doc_id AS id, text, 0 AS source_no FROM documents
    UNION ALL SELECT line_id, line, 1 FROM parallel_lines WHERE side = 'source'
)
