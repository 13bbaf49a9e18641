SELECT o.country AS from_country, o.city AS outbound, i.city AS inbound, f.s_arv
FROM flight f JOIN airport o ON o.code = f.outbound JOIN airport i ON i.code = f.inbound
WHERE o.country IN ('Canada', 'USA') AND i.country IN ('Canada', 'USA') AND o.country <> i.country
  AND CAST(f.s_dep AS DATE) = DATE '2021-04-30' AND CAST(f.s_arv AS DATE) = DATE '2021-04-30'
