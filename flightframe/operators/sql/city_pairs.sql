WITH c AS (SELECT country, city, count(*) AS n FROM airport
           WHERE country IN ('Canada', 'USA') GROUP BY country, city)
SELECT a.country AS from_country, a.city AS outbound, b.city AS inbound, a.n * b.n AS airport_pairs
FROM c a JOIN c b ON a.country <> b.country
