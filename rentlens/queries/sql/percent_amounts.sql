-- The number behind each percent text of the listings; unreadable texts have no row.
SELECT text, TRY_CAST(regexp_extract(
    replace(text, '%', ''), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$'
) AS DOUBLE) AS amount
FROM (
    SELECT host_response_rate AS text FROM listings_raw
    UNION SELECT host_acceptance_rate FROM listings_raw
)
WHERE isfinite(amount)
