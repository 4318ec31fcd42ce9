-- Newest current name per organisation; an undated version ranks newest.
-- Reference SQL (DuckDB dialect) over the tables registered as views.
SELECT DISTINCT ON (organization_id) organization_id, name AS business_name, effective_from
FROM organization_name_entries
WHERE effective_to IS NULL
ORDER BY organization_id, effective_from DESC NULLS FIRST, name ASC NULLS LAST
