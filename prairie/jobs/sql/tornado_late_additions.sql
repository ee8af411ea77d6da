WITH @STORM_CTES@,
firsts AS (SELECT year, min(landed_at) AS first_landed FROM storm_details GROUP BY year)
SELECT f.year, f.first_landed,
       count(*) FILTER (WHERE s.counted)::BIGINT AS tornado_lines,
       count(*) FILTER (WHERE s.counted AND s.landed_at > f.first_landed)::BIGINT
         AS late_tornado_lines
FROM firsts f JOIN storm_flagged s ON s.year = f.year
GROUP BY f.year, f.first_landed
