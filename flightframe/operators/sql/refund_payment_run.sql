WITH d AS (SELECT flight_id, min(datetime) AS t, min(recorded_at) AS known FROM departure GROUP BY flight_id),
     a AS (SELECT flight_id, min(datetime) AS t, min(recorded_at) AS known FROM arrival GROUP BY flight_id),
     x AS (
       SELECT f.id AS flight_id, greatest(d.known, a.known) AS known, o.country = i.country AS domestic,
              epoch_us(d.t) - epoch_us(f.s_dep) AS dep, epoch_us(a.t) - epoch_us(f.s_arv) AS arr
       FROM flight f JOIN d ON d.flight_id = f.id JOIN a ON a.flight_id = f.id
       JOIN airport o ON o.code = f.outbound JOIN airport i ON i.code = f.inbound),
     r AS (
       SELECT *, CASE
         WHEN domestic AND dep >= 5 * 3600000000 AND dep < 10 * 3600000000 THEN 0.35
         WHEN domestic AND dep >= 10 * 3600000000 THEN 0.50
         WHEN NOT domestic AND dep >= 8 * 3600000000 AND dep < 12 * 3600000000 THEN 0.35
         WHEN NOT domestic AND dep >= 12 * 3600000000 THEN 0.50 END AS rate
       FROM x)
SELECT CAST(date_trunc('month', r.known) + INTERVAL 1 MONTH AS DATE) AS run_date, b.pass_id,
       count(*) AS bookings, CAST(sum(r.rate * b.price) AS DOUBLE) AS refund
FROM r JOIN booking b ON b.flight_id = r.flight_id
WHERE r.rate IS NOT NULL AND r.arr * 2 > r.dep
GROUP BY ALL
