-- Sanitised names renamed with (.*driver_)(.+) -> $2, every match replaced.
WITH names AS (
    SELECT DISTINCT regexp_replace(regexp_replace(raw_name, '[^a-zA-Z0-9_:]', '_', 'g'), '^[0-9]', '_') AS name
    FROM observations WHERE raw_name IS NOT NULL
)
SELECT name, regexp_replace(name, '(.*driver_)(.+)', '\2', 'g') AS renamed FROM names
