-- uses: neighbour_fold_scores
-- Test errors of every neighbour count.
SELECT city, k, mse AS test_mse, r2 AS test_r2,
    row_number() OVER (PARTITION BY city ORDER BY round(mse, 6), k) = 1 AS is_best
FROM neighbour_fold_scores
WHERE fold = -1
