-- Distinct company numbers as 8-character text.
-- Reference SQL (DuckDB dialect) over the tables registered as views.
SELECT DISTINCT ipo, lpad(CAST(ipo AS VARCHAR), 8, '0') AS ico
FROM organization_identifier_entries WHERE ipo IS NOT NULL
