SELECT kind, entity_id, p.start_day, p.end_day, count(*) AS n_marks
FROM periods p JOIN marks m USING (kind, entity_id)
WHERE m.start_day BETWEEN p.start_day AND p.end_day
GROUP BY ALL
