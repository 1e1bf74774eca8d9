-- uses: listing_statistics
-- The bounds and the default of each input of the prediction form.
SELECT city, column_name AS feature,
    if(column_name = 'price', 10, round_even(round(min_value, 6), 0)) AS low,
    round_even(round(median, 6), 0) AS default_value,
    round_even(round(mean + 1.5 * (q3 - q1), 6), 0) AS high
FROM listing_statistics
WHERE is_feature
