-- Ledger lines with more than five fields.
SELECT line_no, line, 'too many fields' AS problem
FROM ledger_lines
WHERE len(string_split(line, ',')) > 5
