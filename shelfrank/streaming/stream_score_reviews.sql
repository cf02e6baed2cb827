SELECT * FROM ${refresh_predictions}
