"""Models trained on warehouse data. Predictive models are fitted on the training period only."""
