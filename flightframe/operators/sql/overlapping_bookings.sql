-- Every pair of flights that one passenger has booked.
WITH times AS (
  SELECT DISTINCT ON (id) id, s_dep, s_arv FROM flight WHERE s_arv > s_dep ORDER BY id, s_dep, s_arv
), booked AS (
  SELECT DISTINCT b.pass_id, f.id, f.s_dep, f.s_arv FROM booking b JOIN times f ON f.id = b.flight_id
)
SELECT a.pass_id, a.id AS flight_id, count(*) AS overlaps
FROM booked a JOIN booked b
  ON b.pass_id = a.pass_id AND b.id <> a.id AND b.s_dep < a.s_arv AND a.s_dep < b.s_arv
GROUP BY a.pass_id, a.id
