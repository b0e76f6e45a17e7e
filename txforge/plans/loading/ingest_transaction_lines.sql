SELECT l.line_id,
    CASE WHEN coalesce(trim(line_text, ' '), '') = '' THEN 'blank'
        WHEN len(string_split(line_text, ',')) <> 6 THEN 'field_count'
        WHEN g.line_id IS NULL THEN 'bad_value' ELSE 'ok' END AS status,
    g.* EXCLUDE (line_id)
FROM transaction_lines l LEFT JOIN good_lines g ON g.line_id = l.line_id
