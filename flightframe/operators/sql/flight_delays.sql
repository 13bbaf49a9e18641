WITH d AS (SELECT DISTINCT flight_id, datetime FROM departure),
     a AS (SELECT DISTINCT flight_id, datetime FROM arrival)
SELECT f.id AS flight_id,
       (epoch_us(d.datetime) - epoch_us(f.s_dep)) // 1000000 AS dep_delay,
       (epoch_us(a.datetime) - epoch_us(f.s_arv)) // 1000000 AS arr_delay,
       a.datetime AS arrived_at
FROM flight f JOIN d ON d.flight_id = f.id JOIN a ON a.flight_id = f.id
