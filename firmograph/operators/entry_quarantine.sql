-- History rows breaking a basic rule, one row per broken rule.
-- Reference SQL (DuckDB dialect) over the tables registered as views.
SELECT 'organization_identifier_entries' AS source, organization_id, effective_from, effective_to, 'unknown_organization' AS reason FROM organization_identifier_entries e WHERE NOT EXISTS (SELECT 1 FROM organizations o WHERE o.id = e.organization_id)
UNION ALL
SELECT 'organization_identifier_entries' AS source, organization_id, effective_from, effective_to, 'ends_before_start' AS reason FROM organization_identifier_entries e WHERE effective_from IS NOT NULL AND effective_to IS NOT NULL AND effective_to < effective_from
UNION ALL
SELECT 'organization_identifier_entries' AS source, organization_id, effective_from, effective_to, 'missing_value' AS reason FROM organization_identifier_entries e WHERE ipo IS NULL
UNION ALL
SELECT 'organization_name_entries' AS source, organization_id, effective_from, effective_to, 'unknown_organization' AS reason FROM organization_name_entries e WHERE NOT EXISTS (SELECT 1 FROM organizations o WHERE o.id = e.organization_id)
UNION ALL
SELECT 'organization_name_entries' AS source, organization_id, effective_from, effective_to, 'ends_before_start' AS reason FROM organization_name_entries e WHERE effective_from IS NOT NULL AND effective_to IS NOT NULL AND effective_to < effective_from
UNION ALL
SELECT 'organization_name_entries' AS source, organization_id, effective_from, effective_to, 'missing_value' AS reason FROM organization_name_entries e WHERE name IS NULL
UNION ALL
SELECT 'organization_address_entries' AS source, organization_id, effective_from, effective_to, 'unknown_organization' AS reason FROM organization_address_entries e WHERE NOT EXISTS (SELECT 1 FROM organizations o WHERE o.id = e.organization_id)
UNION ALL
SELECT 'organization_address_entries' AS source, organization_id, effective_from, effective_to, 'ends_before_start' AS reason FROM organization_address_entries e WHERE effective_from IS NOT NULL AND effective_to IS NOT NULL AND effective_to < effective_from
UNION ALL
SELECT 'organization_address_entries' AS source, organization_id, effective_from, effective_to, 'missing_value' AS reason FROM organization_address_entries e WHERE formatted_address IS NULL AND street IS NULL AND reg_number IS NULL AND building_number IS NULL AND postal_code IS NULL AND municipality IS NULL AND district IS NULL AND country IS NULL
UNION ALL
SELECT 'organization_economic_activity_entries' AS source, organization_id, effective_from, effective_to, 'unknown_organization' AS reason FROM organization_economic_activity_entries e WHERE NOT EXISTS (SELECT 1 FROM organizations o WHERE o.id = e.organization_id)
UNION ALL
SELECT 'organization_economic_activity_entries' AS source, organization_id, effective_from, effective_to, 'ends_before_start' AS reason FROM organization_economic_activity_entries e WHERE effective_from IS NOT NULL AND effective_to IS NOT NULL AND effective_to < effective_from
UNION ALL
SELECT 'organization_economic_activity_entries' AS source, organization_id, effective_from, effective_to, 'missing_value' AS reason FROM organization_economic_activity_entries e WHERE description IS NULL
