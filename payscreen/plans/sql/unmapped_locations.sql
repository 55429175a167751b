-- Locations absent from the lookup, with the lookup entry they match after cleanup.
WITH per AS (SELECT location, count(*) AS payments, count(DISTINCT user_id) AS users FROM payments
             WHERE location IS NOT NULL GROUP BY location),
missing AS (SELECT * FROM per WHERE location NOT IN (SELECT location FROM city_countries)),
clean_lookup AS (SELECT lower(trim(nfc_normalize(location))) AS cleaned, min(location) AS match, count(*) AS n
                 FROM city_countries GROUP BY 1)
SELECT m.location, m.payments, m.users, CASE WHEN c.n = 1 THEN c.match END AS cleaned_match
FROM missing m LEFT JOIN clean_lookup c ON lower(trim(nfc_normalize(m.location))) = c.cleaned
