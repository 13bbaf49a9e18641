WITH e AS (SELECT 'departure' AS event, * FROM departure UNION ALL SELECT 'arrival', * FROM arrival),
c AS (SELECT event, flight_id, datetime, recorded_at, count(*) AS copies FROM e
      GROUP BY event, flight_id, datetime, recorded_at)
SELECT event, CAST(recorded_at AS DATE) AS day, sum(copies) AS rows, sum(copies - 1) AS repeats,
       sum(CASE WHEN epoch_us(recorded_at) - epoch_us(datetime) > 3600000000 THEN copies ELSE 0 END) AS late,
       max((epoch_us(recorded_at) - epoch_us(datetime)) // 1000000) AS max_lag_s
FROM c GROUP BY event, CAST(recorded_at AS DATE)
