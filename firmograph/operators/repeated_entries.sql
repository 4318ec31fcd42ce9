-- Exact repeated rows of the history tables.
-- Reference SQL (DuckDB dialect) over the tables registered as views.
SELECT 'organization_identifier_entries' AS source, organization_id, effective_from, effective_to, copies FROM (
  SELECT *, count(*) AS copies FROM organization_identifier_entries GROUP BY ALL HAVING count(*) >= 2)
UNION ALL
SELECT 'organization_name_entries' AS source, organization_id, effective_from, effective_to, copies FROM (
  SELECT *, count(*) AS copies FROM organization_name_entries GROUP BY ALL HAVING count(*) >= 2)
UNION ALL
SELECT 'organization_address_entries' AS source, organization_id, effective_from, effective_to, copies FROM (
  SELECT *, count(*) AS copies FROM organization_address_entries GROUP BY ALL HAVING count(*) >= 2)
UNION ALL
SELECT 'organization_economic_activity_entries' AS source, organization_id, effective_from, effective_to, copies FROM (
  SELECT *, count(*) AS copies FROM organization_economic_activity_entries GROUP BY ALL HAVING count(*) >= 2)
