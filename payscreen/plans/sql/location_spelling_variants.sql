-- Cleaned locations written two or more raw ways.
WITH per AS (SELECT location, count(*) AS n FROM payments WHERE location IS NOT NULL GROUP BY location)
SELECT lower(trim(nfc_normalize(location))) AS cleaned, CAST(count(*) AS INTEGER) AS variants,
       list_sort(list(location)) AS spellings, sum(n)::BIGINT AS payments
FROM per GROUP BY 1 HAVING count(*) >= 2
