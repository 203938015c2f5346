"""Machine learning models trained on the cluster using data from the store."""
