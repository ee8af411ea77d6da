WITH rows AS (
    SELECT try_cast(nullif(regexp_extract(source_file, '^[^_]*_([0-9]{4})_', 1), '') AS INT) AS claims_year,
           upper(state) AS state, hcpcs_code, place_of_service,
           line_srvc_cnt::DOUBLE AS services, avg_payment_amt::DOUBLE AS payment
    FROM (SELECT DISTINCT * FROM provider_services
          WHERE regexp_full_match(line_srvc_cnt, '[0-9]+([.][0-9]+)?')
            AND regexp_full_match(avg_payment_amt, '[0-9]+([.][0-9]+)?'))
    WHERE hcpcs_code IS NOT NULL AND upper(state) IN (@STATE_CODES_52@)
),
items AS (
    SELECT claims_year, state, hcpcs_code, place_of_service, sum(services) AS services, sum(services * payment) AS payments
    FROM rows WHERE claims_year IS NOT NULL GROUP BY ALL HAVING sum(services) > 0
),
totals AS (SELECT claims_year, state, sum(payments) AS payments FROM items GROUP BY ALL)
SELECT n.claims_year, n.state, count(*) AS n_items,
       100 * sum(b.services * n.payments / n.services) / nullif(sum(b.payments), 0) AS price_index,
       sum(b.payments) / nullif(any_value(t.payments), 0) AS coverage
FROM items n
JOIN items b ON b.claims_year = n.claims_year - 1 AND b.state = n.state AND b.hcpcs_code = n.hcpcs_code
            AND b.place_of_service IS NOT DISTINCT FROM n.place_of_service
JOIN totals t ON t.claims_year = b.claims_year AND t.state = b.state
GROUP BY 1, 2
