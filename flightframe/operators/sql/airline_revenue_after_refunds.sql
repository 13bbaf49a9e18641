WITH d AS (SELECT flight_id, min(datetime) AS t FROM departure GROUP BY flight_id),
     a AS (SELECT flight_id, min(datetime) AS t FROM arrival GROUP BY flight_id),
     x AS (
       SELECT f.id AS flight_id, a.t AS arrived_at, o.country = i.country AS domestic,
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
SELECT f.airline, CAST(date_trunc('month', f.s_dep) AS DATE) AS month, b.seat_class,
       count(*) AS bookings, CAST(sum(b.price) AS BIGINT) AS fares,
       CAST(coalesce(sum(r.rate * b.price), 0) AS DOUBLE) AS refunds,
       CAST(sum(b.price - coalesce(r.rate, 0) * b.price) AS DOUBLE) AS net
FROM booking b JOIN flight f ON f.id = b.flight_id
LEFT JOIN r ON r.flight_id = f.id AND r.rate IS NOT NULL AND r.arr * 2 > r.dep
GROUP BY ALL
