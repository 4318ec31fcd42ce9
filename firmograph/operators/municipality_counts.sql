-- Active organisations and current address rows per municipality.
-- Reference SQL (DuckDB dialect) over the tables registered as views.
SELECT a.municipality, count(DISTINCT a.organization_id) AS n_organizations, count(*) AS n_rows
FROM organization_address_entries a
WHERE a.effective_to IS NULL
  AND a.organization_id IN (SELECT id FROM organizations WHERE terminated_on IS NULL AND deleted_at IS NULL AND source_register IS NOT NULL)
GROUP BY a.municipality
