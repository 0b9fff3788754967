"""The feature space, the classifiers trained on it with Spark ML, and the saved detector."""
