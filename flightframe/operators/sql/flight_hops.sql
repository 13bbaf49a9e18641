WITH RECURSIVE paths(destination, arv, num_flights) AS (
  SELECT inbound, s_arv, 1 FROM flight
  WHERE outbound = 'YYZ' AND CAST(s_dep AS DATE) = DATE '2021-04-30'
  UNION ALL
  SELECT f.inbound, f.s_arv, p.num_flights + 1
  FROM paths p JOIN flight f ON f.outbound = p.destination
   AND f.s_dep >= p.arv AND f.s_dep <= p.arv + INTERVAL 24 HOUR
  WHERE p.num_flights < 3)
SELECT destination, CAST(num_flights AS INTEGER) AS num_flights FROM paths
