-- Company rows left in the retired slot after the swap: none.
-- Reference SQL (DuckDB dialect) over the tables registered as views.
SELECT * FROM published_companies WHERE false
