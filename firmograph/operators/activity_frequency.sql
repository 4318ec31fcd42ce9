-- Organisations and rows per current activity description.
-- Reference SQL (DuckDB dialect) over the tables registered as views.
SELECT description, count(DISTINCT organization_id) AS n_organizations, count(*) AS n_rows
FROM organization_economic_activity_entries
WHERE effective_to IS NULL AND description IS NOT NULL
GROUP BY description
