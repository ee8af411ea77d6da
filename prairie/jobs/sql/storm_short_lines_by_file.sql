SELECT source_file, count(*) FILTER (WHERE len(string_split(line, ',')) < 13)::BIGINT AS n_short
FROM storm_details GROUP BY source_file
