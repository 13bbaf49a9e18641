WITH d AS (SELECT DISTINCT flight_id, datetime FROM departure),
x AS (SELECT f.airline, strftime(f.s_dep, '%Y-%m') AS month,
             (epoch_us(d.datetime) - epoch_us(f.s_dep)) / 60000000.0 AS delay
      FROM flight f JOIN d ON d.flight_id = f.id)
SELECT airline, month, count(*) AS departures, count(*) FILTER (WHERE delay <= 15) AS on_time,
       count(*) FILTER (WHERE delay <= 15) / count(*) AS on_time_share, avg(delay) AS avg_delay_min
FROM x GROUP BY airline, month
