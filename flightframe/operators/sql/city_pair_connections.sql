WITH ap AS (SELECT code, city, country FROM airport WHERE country IN ('Canada', 'USA')),
c AS (SELECT country, city, count(*) AS n FROM ap GROUP BY country, city),
grid AS (SELECT a.country AS from_country, a.city AS outbound, b.city AS inbound, a.n * b.n AS pairs
         FROM c a JOIN c b ON a.country <> b.country),
r1 AS (SELECT o.country AS fc, o.city AS oc, i.city AS ic, f.s_arv
       FROM flight f JOIN ap o ON o.code = f.outbound JOIN ap i ON i.code = f.inbound
       WHERE o.country <> i.country AND CAST(f.s_dep AS DATE) = DATE '2021-04-30'
         AND CAST(f.s_arv AS DATE) = DATE '2021-04-30'),
r2 AS (SELECT o.country AS fc, o.city AS oc, i.city AS ic, f2.s_arv
       FROM flight f1 JOIN flight f2 ON f2.outbound = f1.inbound
       JOIN ap o ON o.code = f1.outbound JOIN ap i ON i.code = f2.inbound
       WHERE o.country <> i.country AND CAST(f1.s_dep AS DATE) = DATE '2021-04-30'
         AND CAST(f2.s_arv AS DATE) = DATE '2021-04-30'
         AND CASE WHEN o.country = 'Canada' THEN f2.s_dep = f1.s_arv + INTERVAL 30 MINUTE
                  ELSE f2.s_dep >= f1.s_arv + INTERVAL 30 MINUTE END),
r3 AS (SELECT o.country AS fc, o.city AS oc, i.city AS ic, f3.s_arv
       FROM flight f1 JOIN flight f2 ON f2.outbound = f1.inbound JOIN flight f3 ON f3.outbound = f2.inbound
       JOIN ap o ON o.code = f1.outbound JOIN ap i ON i.code = f3.inbound
       WHERE o.country <> i.country AND CAST(f1.s_dep AS DATE) = DATE '2021-04-30'
         AND CAST(f3.s_arv AS DATE) = DATE '2021-04-30'
         AND f2.s_dep >= f1.s_arv + INTERVAL 30 MINUTE AND f3.s_dep >= f2.s_arv + INTERVAL 30 MINUTE),
allr AS (SELECT 1 AS k, * FROM r1 UNION ALL SELECT 2, * FROM r2 UNION ALL SELECT 3, * FROM r3),
agg AS (SELECT fc, oc, ic, count(*) FILTER (WHERE k = 1) AS n1, count(*) FILTER (WHERE k = 2) AS n2,
               count(*) FILTER (WHERE k = 3) AS n3, min(s_arv) AS earliest
        FROM allr GROUP BY fc, oc, ic)
SELECT DISTINCT g.outbound, g.inbound,
       coalesce(a.n1, 0) * g.pairs AS direct, coalesce(a.n2, 0) * g.pairs AS one_con,
       coalesce(a.n3, 0) * g.pairs AS two_con, a.earliest
FROM grid g LEFT JOIN agg a ON a.fc = g.from_country AND a.oc = g.outbound AND a.ic = g.inbound
