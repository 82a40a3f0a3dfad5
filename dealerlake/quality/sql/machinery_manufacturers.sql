SELECT manufacturer, row_number() OVER (ORDER BY manufacturer) AS position
FROM known_materials
WHERE division LIKE 'M%' AND manufacturer <> ''
GROUP BY manufacturer
