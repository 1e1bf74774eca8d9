-- uses: scaled_cells
-- The z-scores as columns.
SELECT city, id, split,
    min(z) FILTER (position = 1) AS price,
    min(z) FILTER (position = 2) AS availability_365,
    min(z) FILTER (position = 3) AS beds,
    min(z) FILTER (position = 4) AS accommodates,
    min(z) FILTER (position = 5) AS availability_60,
    min(z) FILTER (position = 6) AS review_scores_rating,
    min(z) FILTER (position = 7) AS reviews_per_month,
    min(z) FILTER (position = 8) AS availability_30
FROM scaled_cells
GROUP BY city, id, split
