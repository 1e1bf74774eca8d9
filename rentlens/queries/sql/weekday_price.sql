-- uses: typed_nights
-- Mean price on all seven weekdays; 1 January 2024 was a Monday.
SELECT week.city, CAST(weekday_no AS INTEGER) AS weekday_no,
    dayname(make_date(2024, 1, weekday_no)) AS weekday,
    count(price) AS n,
    avg(price) AS mean_price
FROM (SELECT city, unnest(range(1, 8)) AS weekday_no FROM calendar_raw GROUP BY city) week
LEFT JOIN typed_nights ON week.city = typed_nights.city AND weekday_no = isodow(night)
GROUP BY ALL
