WITH RECURSIVE reached(id, inbound, s_arv, lvl) USING KEY (id) AS (
  SELECT id, inbound, s_arv, 1 FROM flight
  WHERE outbound = 'YYZ' AND CAST(s_dep AS DATE) = DATE '2021-04-30'
  UNION
  SELECT DISTINCT f.id, f.inbound, f.s_arv, r.lvl + 1
  FROM reached r JOIN flight f ON f.outbound = r.inbound
   AND f.s_dep >= r.s_arv AND f.s_dep <= r.s_arv + INTERVAL 24 HOUR
  WHERE f.id NOT IN (SELECT id FROM recurring.reached))
SELECT inbound AS airport, min(s_arv) AS earliest_arrival, CAST(min(lvl) AS INTEGER) AS min_flights
FROM reached GROUP BY inbound
