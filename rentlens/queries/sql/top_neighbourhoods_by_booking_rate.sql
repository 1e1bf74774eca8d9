-- uses: curate_listings
-- The five values of neighbourhood with the highest mean booking_rate.
SELECT city,
    CAST(row_number() OVER (
        PARTITION BY city ORDER BY round(avg(booking_rate), 6) DESC NULLS LAST, neighbourhood
    ) AS INTEGER) AS rank,
    neighbourhood, avg(booking_rate) AS mean_booking_rate
FROM curate_listings
WHERE neighbourhood IS NOT NULL
GROUP BY city, neighbourhood
QUALIFY rank <= 5
