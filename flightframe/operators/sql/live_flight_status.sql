WITH d AS (SELECT flight_id, min(datetime) AS t FROM departure GROUP BY flight_id),
     a AS (SELECT flight_id, min(datetime) AS t FROM arrival GROUP BY flight_id)
SELECT f.id AS flight_id,
       CASE WHEN a.t IS NOT NULL THEN 'arrived' WHEN d.t IS NOT NULL THEN 'departed' ELSE 'scheduled' END AS status,
       d.t AS departed_at, a.t AS arrived_at,
       (epoch_us(d.t) - epoch_us(f.s_dep)) // 1000000 AS dep_delay,
       (epoch_us(a.t) - epoch_us(f.s_arv)) // 1000000 AS arr_delay
FROM flight f LEFT JOIN d ON d.flight_id = f.id LEFT JOIN a ON a.flight_id = f.id
