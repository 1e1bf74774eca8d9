-- uses: money_amounts, percent_amounts
-- Raw texts that cannot be read.
SELECT city, table_name, column_name, value, count(*) AS n
FROM (
    SELECT city, 'listings_raw' AS table_name, column_name, value FROM listings_raw
    UNPIVOT (value FOR column_name IN (price, host_response_rate, host_acceptance_rate))
    UNION ALL
    SELECT city, 'calendar_raw', column_name, value FROM calendar_raw
    UNPIVOT (value FOR column_name IN (price, adjusted_price, available, "date"))
)
WHERE CASE
    WHEN column_name LIKE '%price' THEN value NOT IN (SELECT text FROM money_amounts)
    WHEN column_name LIKE '%rate' THEN value NOT IN (SELECT text FROM percent_amounts)
    WHEN column_name = 'available' THEN value NOT IN ('t', 'f')
    ELSE TRY_CAST(regexp_extract(value, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL
END
GROUP BY ALL
