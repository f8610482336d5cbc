-- JMX attribute rows whose value is neither a number nor a boolean, by bean and attribute.
WITH t AS (
    SELECT *, regexp_replace(coalesce(value, ''), '^\s+|\s+$', '', 'g') AS v FROM mbeans
), bad AS (
    SELECT * FROM t
    WHERE value IS NULL
       OR NOT (regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
               OR v IN ('NaN', 'Infinity', '-Infinity') OR lower(v) IN ('true', 'false'))
)
SELECT object_name, attribute, count(*) AS n_rows, count(DISTINCT emitter_id) AS n_emitters
FROM bad GROUP BY object_name, attribute
