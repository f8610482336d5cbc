-- Effective push-sink options per application file, role and option.
WITH keyed AS (
    SELECT prop_id, app_id, line_no, prop_value,
           regexp_extract(prop_key, '^(\*|driver|executor)\.sink\.prometheus\.(.+)$', 1) AS inst,
           regexp_extract(prop_key, '^(\*|driver|executor)\.sink\.prometheus\.(.+)$', 2) AS option
    FROM sink_properties
    WHERE regexp_full_match(prop_key, '(\*|driver|executor)\.sink\.prometheus\..+')
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY app_id, inst, option ORDER BY line_no DESC) AS k FROM keyed
), spread AS (
    SELECT app_id, r.role, option, prop_value, prop_id, inst <> '*' AS specific
    FROM latest, (VALUES ('driver'), ('executor'), ('unknown')) r(role)
    WHERE k = 1 AND (inst = '*' OR inst = r.role)
), best AS (
    SELECT *, row_number() OVER (PARTITION BY app_id, role, option ORDER BY specific DESC) AS k FROM spread
)
SELECT app_id, role, option, prop_value AS value, prop_id FROM best WHERE k = 1
