WITH @STORM_CTES@
SELECT year, state, event_type FROM storm_scanned WHERE readable
