-- uses: curate_listings
-- Outcomes by number of guests.
SELECT city, round(accommodates, 6) AS accommodates,
    avg(booking_rate) AS mean_booking_rate, avg(revenue) AS mean_revenue
FROM curate_listings
WHERE accommodates IS NOT NULL
GROUP BY 1, 2
