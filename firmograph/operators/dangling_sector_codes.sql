-- Sector codes of active organisations missing from the lookup.
-- Reference SQL (DuckDB dialect) over the tables registered as views.
SELECT main_activity_code_id AS code, count(*) AS n_organizations
FROM organizations
WHERE terminated_on IS NULL AND deleted_at IS NULL AND source_register IS NOT NULL AND main_activity_code_id IS NOT NULL
  AND main_activity_code_id NOT IN (SELECT id FROM main_activity_codes)
GROUP BY main_activity_code_id
