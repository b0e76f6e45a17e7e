SELECT kind, entity_id, day_no, count(*) AS n_marks FROM marked_days GROUP BY ALL
