SELECT least(floor(probability * 10), 9)::INT AS probability_band, count(*) AS n_scored,
       avg(probability) AS mean_probability, avg((label = prediction)::INT) AS accuracy
FROM current_predictions
GROUP BY ALL
