WITH RECURSIVE reached(origin, id, inbound, s_arv, lvl) USING KEY (origin, id) AS (
  SELECT outbound, id, inbound, s_arv, 1 FROM flight WHERE CAST(s_dep AS DATE) = DATE '2021-04-30'
  UNION
  SELECT DISTINCT r.origin, f.id, f.inbound, f.s_arv, r.lvl + 1
  FROM reached r JOIN flight f ON f.outbound = r.inbound AND f.s_dep >= r.s_arv + INTERVAL 30 MINUTE
  WHERE (r.origin, f.id) NOT IN (SELECT (origin, id) FROM recurring.reached))
SELECT origin, inbound AS destination, CAST(min(lvl) AS INTEGER) AS min_flights,
       min(s_arv) AS earliest_arrival
FROM reached WHERE CAST(s_arv AS DATE) = DATE '2021-04-30' AND origin <> inbound
GROUP BY origin, inbound
