WITH @STORM_EVENTS_CTE@
SELECT * FROM storm_events
