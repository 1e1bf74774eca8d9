-- uses: curate_listings
-- The five values of host_location with the highest mean price_avg.
SELECT city,
    CAST(row_number() OVER (
        PARTITION BY city ORDER BY round(avg(price_avg), 6) DESC NULLS LAST, host_location
    ) AS INTEGER) AS rank,
    host_location, avg(price_avg) AS mean_price
FROM curate_listings
WHERE host_location IS NOT NULL
GROUP BY city, host_location
QUALIFY rank <= 5
