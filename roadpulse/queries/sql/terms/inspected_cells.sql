-- Every distinct row of the dump, with the reason if it is malformed.
SELECT *, count(*) AS n_copies,
       CASE WHEN NOT regexp_full_match(hash_key, '(?s)[0-9]{8}_.+') OR hash_key LIKE '0000%'
                 OR try_strptime(hash_key[1:8], '%Y%m%d') IS NULL THEN 'bad_key'
            WHEN NOT regexp_full_match(hash_field, '([01][0-9]|2[0-3])[0-5][0-9]') THEN 'bad_field'
            WHEN NOT regexp_full_match(hash_value, '[0-9]{1,15}_[0-9]{1,15}') THEN 'bad_value'
            WHEN regexp_full_match(hash_value, '[0-9]+_0+') THEN 'zero_count' END AS reason
FROM packed_cells
GROUP BY ALL
