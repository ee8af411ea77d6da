WITH @RATIO_CTES@
SELECT state, provider_group, providers FROM group_counts
