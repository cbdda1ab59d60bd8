WITH recent AS (
    SELECT * FROM target_labels
    WHERE label_ts >= (SELECT max(minute_ts) FROM cells) - INTERVAL 57 MINUTE)
SELECT target_id, count(*) FILTER (side = 'train') AS n_train,
       count(*) FILTER (side = 'test') AS n_test,
       (count(DISTINCT label) FILTER (side = 'train'))::INT AS n_train_classes,
       n_train > 0 AND n_test > 0 AS trainable
FROM usable_targets LEFT JOIN recent USING (target_id)
GROUP BY target_id
