-- uses: typed_nights
-- The correlation of plain and adjusted prices per city.
SELECT city,
    CAST(regr_count(price, adjusted_price) AS BIGINT) AS pairs,
    if(isfinite(corr(price, adjusted_price)), corr(price, adjusted_price), NULL) AS correlation
FROM typed_nights
GROUP BY city
