WITH @RATIO_CTES@
SELECT state, seniors FROM population
