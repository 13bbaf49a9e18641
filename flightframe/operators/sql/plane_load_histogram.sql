WITH x AS (
  SELECT f.airline, f.plane AS tail_number,
         (SELECT count(*) FROM booking b WHERE b.flight_id = f.id) * 100 AS pct_cap,
         2 * p.capacity_economy + p.capacity_first AS cap
  FROM flight f JOIN plane p ON p.tail_number = f.plane)
SELECT airline, tail_number,
       count(*) FILTER (WHERE pct_cap < 20 * cap) AS very_low,
       count(*) FILTER (WHERE pct_cap >= 20 * cap AND pct_cap < 40 * cap) AS low,
       count(*) FILTER (WHERE pct_cap >= 40 * cap AND pct_cap < 60 * cap) AS fair,
       count(*) FILTER (WHERE pct_cap >= 60 * cap AND pct_cap < 80 * cap) AS normal,
       count(*) FILTER (WHERE pct_cap >= 80 * cap) AS high
FROM x WHERE cap <> 0 GROUP BY airline, tail_number
