SELECT manufacturer, count(*) AS materials, row_number() OVER (ORDER BY count(*) DESC, manufacturer) AS position
FROM known_materials
WHERE manufacturer <> ''
GROUP BY manufacturer
