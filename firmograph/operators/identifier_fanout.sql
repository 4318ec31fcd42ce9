-- Active organisations with two or more current company numbers.
-- Reference SQL (DuckDB dialect) over the tables registered as views.
WITH pairs AS (
  SELECT DISTINCT i.organization_id, lpad(CAST(i.ipo AS VARCHAR), 8, '0') AS ico
  FROM organizations o
  JOIN organization_identifier_entries i ON i.organization_id = o.id
  WHERE o.terminated_on IS NULL AND o.deleted_at IS NULL AND o.source_register IS NOT NULL
    AND i.effective_to IS NULL AND i.ipo IS NOT NULL
)
SELECT organization_id, count(*) AS n_icos, list(ico ORDER BY ico) AS icos
FROM pairs GROUP BY organization_id HAVING count(*) >= 2
