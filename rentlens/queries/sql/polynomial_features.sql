-- uses: scaled_cells
-- Products of one, two and three z-scores.
SELECT city, id, name AS term, 1 AS degree, z AS value FROM scaled_cells
UNION ALL
SELECT city, id, a.name || '*' || b.name, 2, a.z * b.z
FROM scaled_cells a JOIN scaled_cells b USING (city, id)
WHERE a.position <= b.position
UNION ALL
SELECT city, id, a.name || '*' || b.name || '*' || c.name, 3, a.z * b.z * c.z
FROM scaled_cells a JOIN scaled_cells b USING (city, id) JOIN scaled_cells c USING (city, id)
WHERE a.position <= b.position AND b.position <= c.position
