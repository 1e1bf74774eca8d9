-- uses: typed_nights
-- Nights with month, weekday and revenue; unreadable prices are 0.
SELECT city, listing_id, night,
    strftime(night, '%m/%Y') AS month_label,
    dayname(night) AS weekday,
    booked,
    coalesce(price, 0) AS price,
    coalesce(adjusted_price, 0) AS adjusted_price,
    if(booked = 1, coalesce(price, 0), 0) AS revenue,
    coalesce(price, 0) <> 0 AS priced
FROM typed_nights
