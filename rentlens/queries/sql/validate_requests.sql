-- uses: feature_input_ranges
-- Requests for unknown cities, and inputs that are missing or out of range.
SELECT DISTINCT request_id, column_name,
    CASE
        WHEN number IS NULL OR NOT isfinite(number) THEN 'missing'
        WHEN number < low THEN 'too_low'
        WHEN number > high THEN 'too_high'
    END AS problem,
    if(isfinite(number), number, NULL) AS value
FROM scoring_requests
UNPIVOT INCLUDE NULLS (number FOR column_name IN (
    price, availability_365, beds, accommodates, availability_60, review_scores_rating,
    reviews_per_month, availability_30
)) inputs
JOIN feature_input_ranges ranges ON inputs.city = ranges.city AND column_name = feature
WHERE problem IS NOT NULL
UNION
SELECT request_id, 'city', 'unknown', NULL
FROM scoring_requests ANTI JOIN listings_raw USING (city)
