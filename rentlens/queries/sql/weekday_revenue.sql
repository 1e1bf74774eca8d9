-- uses: clean_calendar
-- Mean revenue per night by weekday.
SELECT city, CAST(isodow(night) AS INTEGER) AS weekday_no, weekday,
    count(*) AS n,
    avg(revenue) AS mean_revenue
FROM clean_calendar
WHERE night IS NOT NULL
GROUP BY ALL
