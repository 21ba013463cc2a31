-- Valid colour and importance labels with company and ja/en names.
WITH l AS (
    SELECT *, list_filter(list_transform(names, lambda x: x.language), lambda v: v IS NOT NULL) AS langs FROM color_labels
)
SELECT l.company_id, c.name AS company_name, l.category, l.id AS label_id, l.color,
       list_filter(l.names, lambda x: x.language = 'ja')[1].name AS name_ja,
       list_filter(l.names, lambda x: x.language = 'en')[1].name AS name_en
FROM l LEFT JOIN companies c ON c.id = l.company_id
WHERE NOT coalesce(len(list_distinct(l.langs)) < len(l.langs), false)
