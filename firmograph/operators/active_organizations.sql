-- Active organisations: not terminated, not deleted, with a source register.
-- Reference SQL (DuckDB dialect) over the tables registered as views.
SELECT id, main_activity_code_id FROM organizations
WHERE terminated_on IS NULL AND deleted_at IS NULL AND source_register IS NOT NULL
