-- The number behind each money text of the raw tables; unreadable texts have no row.
SELECT text, TRY_CAST(regexp_extract(
    replace(ltrim(text, '$'), ',', ''), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$'
) AS DOUBLE) AS amount
FROM (
    SELECT price AS text FROM calendar_raw
    UNION SELECT adjusted_price FROM calendar_raw
    UNION SELECT price FROM listings_raw
)
WHERE isfinite(amount)
