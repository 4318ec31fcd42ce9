-- The live slot's company rows tagged with the slot (slot_a when no slot metadata exists).
-- Reference SQL (DuckDB dialect) over the tables registered as views.
SELECT coalesce((SELECT max(table_name) FROM snapshot_meta WHERE is_active), 'slot_a') AS table_name, p.*
FROM published_companies p
