-- Planes standing at the start of each stay, counted stay by stay.
WITH legs AS (
  SELECT inbound AS airport, s_arv AS since,
         lead(s_dep) OVER plane_day AS until, lead(outbound) OVER plane_day AS next_from
  FROM flight WHERE plane IS NOT NULL
  WINDOW plane_day AS (PARTITION BY plane ORDER BY s_dep NULLS FIRST, id NULLS FIRST)
), stays AS (
  SELECT airport, since, until FROM legs WHERE next_from = airport AND until > since
), counts AS (
  SELECT a.airport, a.since, count(*) AS standing
  FROM (SELECT DISTINCT airport, since FROM stays) a
  JOIN stays b ON b.airport = a.airport AND b.since <= a.since AND b.until > a.since
  GROUP BY a.airport, a.since
)
SELECT airport, standing AS peak, min(since) AS peak_from
FROM counts c
WHERE standing = (SELECT max(standing) FROM counts m WHERE m.airport = c.airport)
GROUP BY airport, standing
