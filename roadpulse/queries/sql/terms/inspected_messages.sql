-- Every message with its decoded fields, and the reason if it is unusable.
SELECT *,
       CASE WHEN object IS NULL THEN 'not_json'
            WHEN coalesce(monitor_id, '') = '' THEN 'no_monitor'
            WHEN speed_text IS NULL THEN 'no_speed'
            WHEN speed IS NULL THEN 'bad_speed'
            WHEN speed < 0 THEN 'negative_speed' END AS reason
FROM (
    SELECT *,
           object ->> 'monitor_id' AS monitor_id,
           object ->> 'speed' AS speed_text,
           CASE WHEN regexp_full_match(speed_text, ' *[+-]?[0-9]+ *')
                THEN try_cast(trim(speed_text) AS INT) END AS speed
    FROM (
        SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS object
        FROM speed_messages))
