-- uses: curated_cells
-- Summary statistics per city and curated column.
SELECT city, column_name,
    column_name IN (
        'price', 'availability_365', 'beds', 'accommodates', 'availability_60',
        'review_scores_rating', 'reviews_per_month', 'availability_30'
    ) AS is_feature,
    count(value) AS n,
    avg(value) AS mean,
    if(stddev_samp(value) < 1e-9, 0, stddev_samp(value)) AS std,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM curated_cells
GROUP BY city, column_name
