SELECT division, count(*) AS materials, row_number() OVER (ORDER BY count(*) DESC, division) AS position
FROM known_materials
GROUP BY division
