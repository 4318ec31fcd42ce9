-- Current non-null company numbers as 8-character text, repeats kept.
-- Reference SQL (DuckDB dialect) over the tables registered as views.
SELECT organization_id, lpad(CAST(ipo AS VARCHAR), 8, '0') AS ico
FROM organization_identifier_entries
WHERE effective_to IS NULL AND ipo IS NOT NULL
