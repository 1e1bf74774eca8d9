-- uses: curate_listings
-- Outcomes by identity verification, with the city's verdict.
SELECT *,
    CASE max(round(mean_revenue, 6)) FILTER (host_identity_verified = 'f') OVER by_city
        > max(round(mean_revenue, 6)) FILTER (host_identity_verified = 't') OVER by_city
        WHEN true THEN 'might not increase'
        WHEN false THEN 'might increase'
    END AS verdict
FROM (
    SELECT city, host_identity_verified,
        avg(revenue) AS mean_revenue, avg(booking_rate) AS mean_booking_rate
    FROM curate_listings
    WHERE host_identity_verified IS NOT NULL
    GROUP BY ALL
)
WINDOW by_city AS (PARTITION BY city)
