WITH RECURSIVE
d AS (SELECT flight_id, min(datetime) AS t FROM departure GROUP BY flight_id),
a AS (SELECT flight_id, min(datetime) AS t FROM arrival GROUP BY flight_id),
f AS (
  SELECT f.id, f.plane, f.s_dep, f.s_arv, d.t AS departed, a.t AS arrived,
         row_number() OVER (PARTITION BY f.plane ORDER BY f.s_dep, f.id) AS place
  FROM flight f LEFT JOIN d ON d.flight_id = f.id LEFT JOIN a ON a.flight_id = f.id
  WHERE f.plane IS NOT NULL),
held AS (
  SELECT y.plane, y.place, least(epoch_us(y.departed), epoch_us(x.arrived)) - epoch_us(y.s_dep) AS us
  FROM f x JOIN f y ON y.plane = x.plane AND y.place = x.place + 1
  WHERE x.arrived > x.s_arv AND x.arrived > y.s_dep AND y.departed > y.s_dep),
chain AS (
  SELECT f.id AS root, f.plane, h.place, h.us
  FROM f JOIN held h ON h.plane = f.plane AND h.place = f.place + 1
  WHERE NOT EXISTS (SELECT 1 FROM held g WHERE g.plane = f.plane AND g.place = f.place)
  UNION ALL
  SELECT c.root, c.plane, h.place, h.us
  FROM chain c JOIN held h ON h.plane = c.plane AND h.place = c.place + 1)
SELECT root AS root_flight_id, plane, count(*) AS flights, CAST(sum(us) // 1000000 AS BIGINT) AS delay_s
FROM chain GROUP BY root, plane
