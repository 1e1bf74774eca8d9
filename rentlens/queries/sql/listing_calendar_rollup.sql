-- uses: clean_calendar
-- Each listing's means over all nights, and its spread over the priced ones.
SELECT city, listing_id,
    count(*) AS nights,
    avg(price) AS price,
    avg(revenue) AS revenue,
    100.0 * sum(booked) / count(*) AS booking_rate,
    avg(price) FILTER (priced) AS price_avg,
    stddev_samp(price) FILTER (priced) AS price_std
FROM clean_calendar
GROUP BY city, listing_id
