WITH d AS (SELECT DISTINCT flight_id, datetime FROM departure)
SELECT date_trunc('hour', d.datetime) AS window_start, f.outbound AS airport, count(*) AS departures,
       avg((epoch_us(d.datetime) - epoch_us(f.s_dep)) / 60000000.0) AS avg_delay_min,
       max((epoch_us(d.datetime) - epoch_us(f.s_dep)) / 60000000.0) AS max_delay_min
FROM d JOIN flight f ON f.id = d.flight_id
GROUP BY date_trunc('hour', d.datetime), f.outbound
