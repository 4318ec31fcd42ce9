-- Current activities per organisation joined by '; ' in ascending order.
-- Reference SQL (DuckDB dialect) over the tables registered as views.
SELECT organization_id,
       string_agg(description, '; ' ORDER BY description) AS business_activity,
       count(description) AS n_items
FROM organization_economic_activity_entries
WHERE effective_to IS NULL
GROUP BY organization_id
