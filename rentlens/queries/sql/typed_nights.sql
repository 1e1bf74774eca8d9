-- uses: money_amounts
-- Calendar rows with typed values, null where unreadable.
SELECT city, listing_id,
    TRY_CAST(regexp_extract("date", '^\d{4}-\d\d-\d\d$') AS DATE) AS night,
    CAST(available IS NOT DISTINCT FROM 't' AS INTEGER) AS booked,
    plain.amount AS price,
    adjusted.amount AS adjusted_price
FROM calendar_raw
LEFT JOIN money_amounts plain ON calendar_raw.price = plain.text
LEFT JOIN money_amounts adjusted ON calendar_raw.adjusted_price = adjusted.text
