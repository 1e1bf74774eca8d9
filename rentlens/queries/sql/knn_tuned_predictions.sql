-- uses: neighbour_means, knn_search
-- Test predictions with the neighbour count that is best by absolute error.
SELECT city, id, actual, predicted, actual - predicted AS residual, k
FROM neighbour_means JOIN knn_search USING (city, k)
WHERE fold = -1 AND best_by_mae
