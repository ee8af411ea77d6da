SELECT * FROM state_seniors
WHERE NOT coalesce(regexp_full_match(replace(replace(seniors_raw, '"', ''), ',', ''), '[0-9]+'),
                   false)
