-- Untyped samples of each process's latest dump: domain_firstvalue_attribute, other properties as labels.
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
), latest AS (
    SELECT s.* FROM shaped s
    JOIN (SELECT emitter_id, max(snapshot_ts) AS t FROM shaped GROUP BY ALL) l
      ON l.emitter_id = s.emitter_id AND l.t = s.snapshot_ts
), named AS (
    SELECT *, regexp_replace(regexp_replace(
                  domain || '_' || CASE WHEN len(properties) > 0 THEN properties[1].value || '_' ELSE '' END || attribute,
                  '[^a-zA-Z0-9_:]', '_', 'g'), '^[0-9]', '_') AS n
    FROM latest
)
SELECT emitter_id, snapshot_ts, object_name, attribute, n AS source_name, n AS family, 'untyped' AS type, n AS name,
       list_transform(properties[2:], lambda p: {'name': regexp_replace(regexp_replace(p.name, '[^a-zA-Z0-9_:]', '_', 'g'),
                                                                        '^[0-9]', '_'),
                                                 'value': regexp_replace(p.value, '^"(.*)"$', '\1')}) AS labels,
       value
FROM named
