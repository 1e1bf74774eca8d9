-- uses: charted_values
-- The Gaussian density curve of every chart, summed over all its values.
SELECT chart, city, pos, x, if(sum(part) < 1e-9, 0, sum(part)) AS height
FROM (
    SELECT chart, city, pos,
        lowest + pos * (highest - lowest) / 199 AS x,
        deviation * pow(total, -0.2) AS bandwidth,
        n * exp(-0.5 * pow((x - value) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))
            * (highest - lowest) / bins AS part
    FROM (SELECT *, CAST(unnest(range(200)) AS INTEGER) AS pos FROM charted_values)
    WHERE deviation > 1e-9
)
GROUP BY chart, city, pos, x
