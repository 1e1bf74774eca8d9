-- uses: curate_listings
-- Booking rate by superhost flag.
SELECT city, host_is_superhost, avg(booking_rate) AS mean_booking_rate
FROM curate_listings
WHERE host_is_superhost IS NOT NULL
GROUP BY ALL
