-- Final state and registration order of each process's collectors.
WITH state AS (
    SELECT emitter_id, collector,
           max("at") FILTER (WHERE action = 'register') AS last_registered_at
    FROM collector_log GROUP BY emitter_id, collector
), last_event AS (
    SELECT emitter_id, collector, action,
           row_number() OVER (PARTITION BY emitter_id, collector ORDER BY "at" DESC, event_id DESC) AS k
    FROM collector_log
)
SELECT s.emitter_id, s.collector, l.action = 'register' AS active, s.last_registered_at,
       row_number() OVER (PARTITION BY s.emitter_id ORDER BY s.last_registered_at ASC NULLS LAST, s.collector) AS position
FROM state s JOIN last_event l ON l.emitter_id = s.emitter_id AND l.collector = s.collector AND l.k = 1
