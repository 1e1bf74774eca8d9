-- uses: neighbour_fold_scores
-- Cross-validation and test scores of every neighbour count.
SELECT *,
    row_number() OVER (PARTITION BY city ORDER BY round(cv_r2, 9) DESC, k) = 1 AS best_by_r2,
    row_number() OVER (PARTITION BY city ORDER BY round(cv_mae, 9), k) = 1 AS best_by_mae
FROM (
    SELECT city, k,
        avg(r2) FILTER (fold >= 0) AS cv_r2,
        avg(mae) FILTER (fold >= 0) AS cv_mae,
        min(r2) FILTER (fold = -1) AS test_r2,
        min(mae) FILTER (fold = -1) AS test_mae
    FROM neighbour_fold_scores
    GROUP BY city, k
)
