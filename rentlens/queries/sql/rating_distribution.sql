-- uses: chart_bins, chart_curves
-- The histogram and density curve of review ratings.
SELECT city, 'bin' AS series, bin AS pos, low AS x, CAST(n AS DOUBLE) AS y
FROM chart_bins WHERE chart = 'rating'
UNION ALL
SELECT city, 'curve', pos, x, height FROM chart_curves WHERE chart = 'rating'
