-- Rows per registry table.
-- Reference SQL (DuckDB dialect) over the tables registered as views.
SELECT 'organizations' AS table_name, count(*) AS row_count FROM organizations
UNION ALL
SELECT 'organization_identifier_entries' AS table_name, count(*) AS row_count FROM organization_identifier_entries
UNION ALL
SELECT 'organization_name_entries' AS table_name, count(*) AS row_count FROM organization_name_entries
UNION ALL
SELECT 'organization_address_entries' AS table_name, count(*) AS row_count FROM organization_address_entries
UNION ALL
SELECT 'organization_economic_activity_entries' AS table_name, count(*) AS row_count FROM organization_economic_activity_entries
UNION ALL
SELECT 'main_activity_codes' AS table_name, count(*) AS row_count FROM main_activity_codes
