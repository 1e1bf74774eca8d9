-- Missing values per table, city and column.
SELECT 'listings_raw' AS table_name, city, column_name,
    replace(lower(min(cell.kind)), 'varchar', 'string') AS data_type,
    count(*) FILTER (
        cell.text IS NULL OR cell.kind = 'DOUBLE' AND ltrim(cell.text, '-') IN ('nan', 'inf')
    ) AS "nulls",
    count(*) - "nulls" AS non_nulls
FROM (
    SELECT city, {
        'kind': typeof(COLUMNS(* EXCLUDE (city))),
        'text': CAST(COLUMNS(* EXCLUDE (city)) AS VARCHAR)
    }
    FROM listings_raw
)
UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (city))))
GROUP BY city, column_name
UNION ALL
SELECT 'calendar_raw' AS table_name, city, column_name,
    replace(lower(min(cell.kind)), 'varchar', 'string') AS data_type,
    count(*) FILTER (
        cell.text IS NULL OR cell.kind = 'DOUBLE' AND ltrim(cell.text, '-') IN ('nan', 'inf')
    ) AS "nulls",
    count(*) - "nulls" AS non_nulls
FROM (
    SELECT city, {
        'kind': typeof(COLUMNS(* EXCLUDE (city))),
        'text': CAST(COLUMNS(* EXCLUDE (city)) AS VARCHAR)
    }
    FROM calendar_raw
)
UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (city))))
GROUP BY city, column_name
