"""Models trained on the warehouse: scores, predictions, recommendations and segments."""
