-- uses: curated_cells, top_label_indicators, dummy_indicators
-- All cells of the cities' matrices.
SELECT city, id, column_name AS feature, value FROM curated_cells
UNION ALL SELECT * FROM top_label_indicators
UNION ALL SELECT * FROM dummy_indicators
