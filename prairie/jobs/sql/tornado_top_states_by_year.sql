WITH @STORM_CTES@
SELECT year, rank, state, tornado_count FROM (
    SELECT year, state, tornado_count,
           row_number() OVER (PARTITION BY year ORDER BY tornado_count DESC, state)::INT AS rank
    FROM year_counts
) t WHERE rank <= 5
