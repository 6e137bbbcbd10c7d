-- Daily rows for every reporting day absent from the daily layer that holds at least
-- 16 cleaned rows per listed location.
SELECT * FROM (:rollup) WHERE day IN (:pending)
