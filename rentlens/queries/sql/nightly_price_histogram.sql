-- uses: chart_bins
-- Nightly prices in 500 bins.
SELECT city, bin, low, high, n FROM chart_bins WHERE chart = 'price'
