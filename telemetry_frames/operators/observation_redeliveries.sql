-- Rows, distinct observations, redeliveries and widest arrival gap (seconds) per process.
WITH per_obs AS (
    SELECT emitter_id, seq, count(*) AS n,
           (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS gap
    FROM observations GROUP BY emitter_id, seq
)
SELECT emitter_id, sum(n) AS n_rows, count(*) AS n_observations, sum(n) - count(*) AS n_redelivered,
       coalesce(max(gap), 0) AS max_gap_s
FROM per_obs GROUP BY emitter_id
