-- Sector names in keyword form: accents, case, punctuation and white space folded,
-- spaces replaced by underscores.
-- Reference SQL (DuckDB dialect) over the tables registered as views.
SELECT id,
       replace(trim(regexp_replace(
         translate(replace(lower(strip_accents(name)), '&', ' and '),
                   '''"()/,.;:+!?[]{}|\-', '                   '),
         '\s+', ' ', 'g')), ' ', '_') AS keyword
FROM main_activity_codes
