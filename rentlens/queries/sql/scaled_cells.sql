-- uses: model_inputs
-- One z-score per modelled listing and feature, with the feature's position.
SELECT city, id, split, name,
    list_position([
        'price', 'availability_365', 'beds', 'accommodates', 'availability_60',
        'review_scores_rating', 'reviews_per_month', 'availability_30'
    ], name) AS position,
    stddev_pop(value) FILTER (split = 'train') OVER feature AS deviation,
    (value - avg(value) FILTER (split = 'train') OVER feature)
        / if(deviation < 1e-9, 1, deviation) AS score,
    if(abs(score) < 1e-9, 0, score) AS z
FROM model_inputs
UNPIVOT (value FOR name IN (
    price, availability_365, beds, accommodates, availability_60, review_scores_rating,
    reviews_per_month, availability_30
))
WINDOW feature AS (PARTITION BY city, name)
