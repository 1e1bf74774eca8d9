-- uses: chart_curves
-- The density curve of nightly prices.
SELECT city, pos, x, height FROM chart_curves WHERE chart = 'price'
