-- Name history summary per organisation.
-- Reference SQL (DuckDB dialect) over the tables registered as views.
SELECT organization_id, count(*) AS n_versions,
       count(*) FILTER (WHERE effective_to IS NULL) AS n_current,
       min(effective_from) AS first_from, max(effective_from) AS last_from,
       count(DISTINCT name) AS n_distinct_names
FROM organization_name_entries
GROUP BY organization_id
