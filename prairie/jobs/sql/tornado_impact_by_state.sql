WITH @STORM_EVENTS_CTE@
SELECT year(begin_date)::INT AS year, state, count(*)::BIGINT AS n_events,
       coalesce(sum(injuries), 0)::BIGINT AS injuries, coalesce(sum(deaths), 0)::BIGINT AS deaths,
       coalesce(sum(damage), 0)::DOUBLE AS damage,
       count(*) FILTER (WHERE damage IS NULL)::BIGINT AS n_no_damage_figure
FROM storm_events
WHERE contains(event_type, 'Tornado') AND state IN (@STATE_NAMES@)
GROUP BY 1, 2
