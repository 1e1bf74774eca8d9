-- uses: typed_nights, typed_listings
-- The distinct values of the three distribution charts, with the shape of each chart.
SELECT DISTINCT chart, city, bins, value,
    count(*) OVER (PARTITION BY chart, city, value) AS n,
    min(value) OVER whole AS lowest,
    max(value) OVER whole AS highest,
    stddev_samp(value) OVER whole AS deviation,
    count(*) OVER whole AS total
FROM (
    SELECT 'price' AS chart, city, 500 AS bins, price AS value FROM typed_nights
    UNION ALL
    SELECT 'rating', city, 30, review_scores_rating FROM typed_listings
    UNION ALL
    SELECT 'response', city, 10,
        coalesce(host_response_rate, avg(host_response_rate) OVER (PARTITION BY city))
    FROM typed_listings
)
WHERE value IS NOT NULL
WINDOW whole AS (PARTITION BY chart, city)
