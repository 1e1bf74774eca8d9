-- uses: typed_nights
-- Summary statistics per city and calendar column.
SELECT city, column_name,
    count(value) AS n,
    avg(value) AS mean,
    if(stddev_samp(value) < 1e-9, 0, stddev_samp(value)) AS std,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM (SELECT city, price, adjusted_price, CAST(booked AS DOUBLE) AS available FROM typed_nights)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (price, adjusted_price, available))
GROUP BY city, column_name
