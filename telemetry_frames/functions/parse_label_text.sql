-- Every labels and group-key option line parsed: trailing commas dropped, split at commas, each piece
-- name=value split at the last '=', names sanitised, a repeated name keeping its last value; ok false on error.
WITH lines AS (
    SELECT prop_id, app_id, prop_value AS t,
           regexp_extract(prop_key, '^(\*|driver|executor)\.sink\.prometheus\.(.+)$', 2) AS option
    FROM sink_properties
    WHERE regexp_full_match(prop_key, '(\*|driver|executor)\.sink\.prometheus\..+')
), typed AS (
    SELECT *, string_split(regexp_replace(t, ',+$', ''), ',') AS pieces,
           regexp_full_match(t, ',+') AS only_commas
    FROM lines WHERE option IN ('labels', 'group-key')
), checked AS (
    SELECT *, CASE WHEN t = '' THEN false WHEN only_commas THEN true
                   ELSE list_bool_and(list_transform(pieces, lambda x: regexp_full_match(x, '(.+)\s*=\s*(.*)'))) END AS ok
    FROM typed
), parsed AS (
    SELECT *, list_transform(pieces, lambda x: {'name': regexp_replace(regexp_replace(
                  regexp_extract(x, '^(.+)\s*=\s*(.*)$', 1), '[^a-zA-Z0-9_:]', '_', 'g'), '^[0-9]', '_'),
                  'value': regexp_extract(x, '^(.+)\s*=\s*(.*)$', 2)}) AS l
    FROM checked
)
SELECT prop_id, app_id, option, ok,
       CASE WHEN NOT ok THEN NULL
            WHEN only_commas THEN list_filter(l, lambda x: false)
            ELSE list_filter(l, lambda x, i: NOT list_contains(list_transform(l[i + 1:], lambda y: y.name), x.name)) END
           AS labels
FROM parsed
