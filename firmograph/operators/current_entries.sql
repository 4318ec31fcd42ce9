-- Open versions of the four history tables.
-- Reference SQL (DuckDB dialect) over the tables registered as views.
SELECT 'organization_identifier_entries' AS source, organization_id, effective_from FROM organization_identifier_entries WHERE effective_to IS NULL
UNION ALL
SELECT 'organization_name_entries' AS source, organization_id, effective_from FROM organization_name_entries WHERE effective_to IS NULL
UNION ALL
SELECT 'organization_address_entries' AS source, organization_id, effective_from FROM organization_address_entries WHERE effective_to IS NULL
UNION ALL
SELECT 'organization_economic_activity_entries' AS source, organization_id, effective_from FROM organization_economic_activity_entries WHERE effective_to IS NULL
