SELECT *, predicted_class <= 1 AS congested FROM message_forecasts
