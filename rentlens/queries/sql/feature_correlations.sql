-- uses: curate_listings
-- Pairwise correlations of the model features.
WITH cells AS (
    SELECT city, id, name, value FROM curate_listings
    UNPIVOT INCLUDE NULLS (value FOR name IN (
        price, availability_365, beds, accommodates, availability_60, review_scores_rating,
        reviews_per_month, availability_30
    ))
)
SELECT city, a.name AS feature_a, b.name AS feature_b,
    if(stddev_samp(a.value) >= 1e-9 AND stddev_samp(b.value) >= 1e-9, corr(a.value, b.value), NULL)
        AS correlation
FROM cells a JOIN cells b USING (city, id)
GROUP BY ALL
