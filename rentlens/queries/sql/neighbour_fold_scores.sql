-- uses: neighbour_means
-- Errors per city, neighbour count and fold.
SELECT city, k, fold,
    avg(abs(actual - predicted)) AS mae,
    avg(pow(actual - predicted, 2)) AS mse,
    if(stddev_pop(actual) >= 1e-9, 1 - mse / var_pop(actual), NULL) AS r2
FROM neighbour_means
GROUP BY city, k, fold
