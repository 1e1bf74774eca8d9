-- uses: neighbour_means
-- Test predictions from three neighbours.
SELECT city, id, actual, predicted FROM neighbour_means WHERE fold = -1 AND k = 3
