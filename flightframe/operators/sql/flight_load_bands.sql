WITH x AS (
  SELECT f.id AS flight_id, f.airline, p.tail_number,
         (SELECT count(*) FROM booking b WHERE b.flight_id = f.id) AS booked,
         2 * p.capacity_economy + p.capacity_first AS cap
  FROM flight f JOIN plane p ON p.tail_number = f.plane)
SELECT flight_id, airline, tail_number,
  CASE WHEN cap = 0 THEN NULL
       WHEN booked * 100 >= 80 * cap THEN 'high'
       WHEN booked * 100 >= 60 * cap THEN 'normal'
       WHEN booked * 100 >= 40 * cap THEN 'fair'
       WHEN booked * 100 >= 20 * cap THEN 'low'
       ELSE 'very_low' END AS band
FROM x
