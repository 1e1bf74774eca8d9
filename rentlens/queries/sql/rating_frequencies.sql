-- All ratings, ranked by their number of listings.
SELECT city,
    CAST(row_number() OVER (
        PARTITION BY city ORDER BY count(*) DESC, review_scores_rating
    ) AS INTEGER) AS rank,
    review_scores_rating AS rating, count(*) AS listings
FROM listings_raw
WHERE isfinite(review_scores_rating)
GROUP BY city, review_scores_rating
