WITH l1 AS (SELECT inbound AS apt, s_arv AS t, CAST(count(*) AS HUGEINT) AS paths FROM flight
            WHERE outbound = 'YYZ' AND CAST(s_dep AS DATE) = DATE '2021-04-30' GROUP BY inbound, s_arv),
l2 AS (SELECT f.inbound AS apt, f.s_arv AS t, sum(l.paths) AS paths FROM l1 l JOIN flight f
        ON f.outbound = l.apt AND f.s_dep >= l.t AND f.s_dep <= l.t + INTERVAL 24 HOUR GROUP BY f.inbound, f.s_arv),
l3 AS (SELECT f.inbound AS apt, f.s_arv AS t, sum(l.paths) AS paths FROM l2 l JOIN flight f
        ON f.outbound = l.apt AND f.s_dep >= l.t AND f.s_dep <= l.t + INTERVAL 24 HOUR GROUP BY f.inbound, f.s_arv),
l4 AS (SELECT f.inbound AS apt, f.s_arv AS t, sum(l.paths) AS paths FROM l3 l JOIN flight f
        ON f.outbound = l.apt AND f.s_dep >= l.t AND f.s_dep <= l.t + INTERVAL 24 HOUR GROUP BY f.inbound, f.s_arv),
l5 AS (SELECT f.inbound AS apt, f.s_arv AS t, sum(l.paths) AS paths FROM l4 l JOIN flight f
        ON f.outbound = l.apt AND f.s_dep >= l.t AND f.s_dep <= l.t + INTERVAL 24 HOUR GROUP BY f.inbound, f.s_arv),
l6 AS (SELECT f.inbound AS apt, f.s_arv AS t, sum(l.paths) AS paths FROM l5 l JOIN flight f
        ON f.outbound = l.apt AND f.s_dep >= l.t AND f.s_dep <= l.t + INTERVAL 24 HOUR GROUP BY f.inbound, f.s_arv),
l7 AS (SELECT f.inbound AS apt, f.s_arv AS t, sum(l.paths) AS paths FROM l6 l JOIN flight f
        ON f.outbound = l.apt AND f.s_dep >= l.t AND f.s_dep <= l.t + INTERVAL 24 HOUR GROUP BY f.inbound, f.s_arv),
l8 AS (SELECT f.inbound AS apt, f.s_arv AS t, sum(l.paths) AS paths FROM l7 l JOIN flight f
        ON f.outbound = l.apt AND f.s_dep >= l.t AND f.s_dep <= l.t + INTERVAL 24 HOUR GROUP BY f.inbound, f.s_arv)
SELECT destination, CAST(num_flights AS INTEGER) AS num_flights, CAST(sum(paths) AS DECIMAL(38,0)) AS paths FROM (
  SELECT apt AS destination, 1 AS num_flights, paths FROM l1 UNION ALL
  SELECT apt AS destination, 2 AS num_flights, paths FROM l2 UNION ALL
  SELECT apt AS destination, 3 AS num_flights, paths FROM l3 UNION ALL
  SELECT apt AS destination, 4 AS num_flights, paths FROM l4 UNION ALL
  SELECT apt AS destination, 5 AS num_flights, paths FROM l5 UNION ALL
  SELECT apt AS destination, 6 AS num_flights, paths FROM l6 UNION ALL
  SELECT apt AS destination, 7 AS num_flights, paths FROM l7 UNION ALL
  SELECT apt AS destination, 8 AS num_flights, paths FROM l8 
) GROUP BY destination, num_flights
