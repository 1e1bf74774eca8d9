-- uses: scaled_cells, model_inputs
-- By brute force, each listing's prediction from its k nearest; fold -1 is the test split.
WITH points AS (
    SELECT city, id, if(m.split = 'test', -1, fold5) AS fold, revenue,
        list(z ORDER BY position) AS x
    FROM scaled_cells JOIN model_inputs m USING (city, id)
    GROUP BY ALL
), nearest AS (
    SELECT city, own.id, own.fold, own.revenue AS actual,
        list(other.revenue ORDER BY round(list_distance(own.x, other.x), 9), other.id)[:29]
            AS labels
    FROM points own JOIN points other USING (city)
    WHERE other.fold >= 0 AND other.fold <> own.fold
    GROUP BY ALL
)
SELECT city, id, fold, actual, k, list_avg(labels[:k]) AS predicted
FROM (SELECT *, CAST(unnest(range(1, 30)) AS INTEGER) AS k FROM nearest)
