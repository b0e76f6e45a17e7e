WITH split AS (
    SELECT line_id, [trim(field, ' ') FOR field IN string_split(line_text, ',')] AS f, file_name
    FROM compromise_lines
),
headed AS (
    SELECT line_id, f,
        first_value([lower(name) FOR name IN f]) OVER (PARTITION BY file_name ORDER BY line_id) AS h
    FROM split
),
named AS (
    SELECT line_id, kind,
        f[list_position(h, prefix || '_1')] AS text_1,
        f[list_position(h, prefix || '_2')] AS text_2,
        f[list_position(h, 'day')] AS text_day
    FROM headed
    JOIN (VALUES ('terminal', 'ter'), ('customer', 'cust')) kinds(kind, prefix)
        ON list_sort(h) = list_sort([prefix || '_1', prefix || '_2', 'day'])
    WHERE regexp_full_match(array_to_string(f, ','), '([+-]?\d+)?(,([+-]?\d+)?){2}')
)
SELECT line_id, kind, try_cast(text_1 AS BIGINT) AS id_1, try_cast(text_2 AS BIGINT) AS id_2,
    try_cast(text_day AS INTEGER) AS start_day
FROM named
WHERE (text_1 = '' OR id_1 IS NOT NULL) AND (text_2 = '' OR id_2 IS NOT NULL)
    AND (text_day = '' OR start_day IS NOT NULL)
