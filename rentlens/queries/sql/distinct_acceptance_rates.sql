-- uses: percent_amounts
-- Each spelling of the acceptance rate with its number.
SELECT DISTINCT city, host_acceptance_rate, amount AS rate
FROM listings_raw LEFT JOIN percent_amounts ON host_acceptance_rate = text
