"""Jobs that compute predictions, recommendations and similar products from a saved model."""
