-- uses: curate_listings
-- Outcomes by room type.
SELECT city, room_type, avg(booking_rate) AS mean_booking_rate, avg(revenue) AS mean_revenue
FROM curate_listings
WHERE room_type IS NOT NULL
GROUP BY ALL
