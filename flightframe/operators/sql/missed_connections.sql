WITH d AS (SELECT flight_id, min(datetime) AS t FROM departure GROUP BY flight_id),
     a AS (SELECT flight_id, min(datetime) AS t FROM arrival GROUP BY flight_id),
     b AS (SELECT DISTINCT b.pass_id, f.id, f.outbound, f.inbound, f.s_dep, f.s_arv
           FROM booking b JOIN flight f ON f.id = b.flight_id),
     pairs AS (
       SELECT x.pass_id, x.id, x.inbound AS airport, y.id AS next_id,
              row_number() OVER (PARTITION BY x.pass_id, x.id ORDER BY y.s_dep, y.id) AS place
       FROM b x JOIN b y ON y.pass_id = x.pass_id AND y.outbound = x.inbound AND y.id <> x.id
        AND y.s_dep BETWEEN x.s_arv + INTERVAL 30 MINUTE AND x.s_arv + INTERVAL 24 HOUR)
SELECT p.pass_id, p.id AS flight_id, p.next_id AS missed_flight_id, p.airport,
       (epoch_us(a.t) - epoch_us(d.t)) // 1000000 AS late_s
FROM pairs p JOIN a ON a.flight_id = p.id JOIN d ON d.flight_id = p.next_id
WHERE p.place = 1 AND d.t < a.t
