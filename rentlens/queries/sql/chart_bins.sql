-- uses: charted_values
-- Equal-width bins of every chart, empty ones included.
WITH placed AS (
    SELECT *,
        if(lowest = highest, lowest - 0.5, lowest) AS origin,
        if(lowest = highest, 1, highest - lowest) / bins AS width,
        least(floor((value - origin) / width + 1e-9), bins - 1) AS bin
    FROM charted_values
), every_bin AS (
    SELECT chart, city, origin, width, CAST(unnest(range(bins)) AS INTEGER) AS bin
    FROM (SELECT DISTINCT chart, city, origin, width, bins FROM placed)
)
SELECT chart, city, b.bin,
    b.origin + b.bin * b.width AS low,
    b.origin + (b.bin + 1) * b.width AS high,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS n
FROM every_bin b LEFT JOIN placed USING (chart, city, bin)
GROUP BY ALL
