SELECT division, if(left(division, 2) IN ('MN', 'MU'), 'Check pattern', 'Machinery') AS category,
    count(*) AS materials, row_number() OVER (ORDER BY division) AS position
FROM known_materials
WHERE division LIKE 'M%'
GROUP BY division
