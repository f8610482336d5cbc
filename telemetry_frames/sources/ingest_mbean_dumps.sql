-- Typed JMX dump rows: numbers and booleans parsed, other values left out, repeated rows counted once
-- (greatest value), with the bean's domain and ordered properties.
WITH typed AS (
    SELECT emitter_id, snapshot_ts, object_name, attribute, max(num) AS value
    FROM (SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS v FROM mbeans) m,
         LATERAL (SELECT CASE
             WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') OR v IN ('NaN', 'Infinity', '-Infinity')
                 THEN CAST(v AS DOUBLE)
             WHEN lower(v) = 'true' THEN 1.0 WHEN lower(v) = 'false' THEN 0.0 END AS num)
    WHERE num IS NOT NULL
    GROUP BY emitter_id, snapshot_ts, object_name, attribute
), shaped AS (
    SELECT *,
           CASE WHEN instr(object_name, ':') > 0 THEN substr(object_name, 1, instr(object_name, ':') - 1)
                ELSE object_name END AS domain,
           CASE WHEN instr(object_name, ':') = 0 OR substr(object_name, instr(object_name, ':') + 1) = '' THEN []
                ELSE list_transform(string_split(substr(object_name, instr(object_name, ':') + 1), ','),
                        lambda p: {'name': CASE WHEN instr(p, '=') > 0 THEN substr(p, 1, instr(p, '=') - 1) ELSE p END,
                                   'value': CASE WHEN instr(p, '=') > 0 THEN substr(p, instr(p, '=') + 1) ELSE '' END})
                END AS properties
    FROM typed
)
SELECT emitter_id, snapshot_ts, object_name, attribute, value, domain, properties FROM shaped
