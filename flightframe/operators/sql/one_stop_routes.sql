SELECT o.country AS from_country, o.city AS outbound, i.city AS inbound, f2.s_arv
FROM flight f1 JOIN flight f2 ON f2.outbound = f1.inbound
JOIN airport o ON o.code = f1.outbound JOIN airport i ON i.code = f2.inbound
WHERE o.country IN ('Canada', 'USA') AND i.country IN ('Canada', 'USA') AND o.country <> i.country
  AND CAST(f1.s_dep AS DATE) = DATE '2021-04-30' AND CAST(f2.s_arv AS DATE) = DATE '2021-04-30'
  AND CASE WHEN o.country = 'Canada' THEN f2.s_dep = f1.s_arv + INTERVAL 30 MINUTE
           ELSE f2.s_dep >= f1.s_arv + INTERVAL 30 MINUTE END
