-- The k wettest city-days, ranked.
SELECT CAST(row_number() OVER (ORDER BY total_precipitation DESC NULLS LAST, city, day) AS INTEGER) AS rank,
  city, day, total_precipitation
FROM (:latest) ORDER BY rank LIMIT :k
