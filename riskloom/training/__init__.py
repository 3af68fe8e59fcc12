"""Model training on Spark: boosted trees, cross-validation and logistic regression."""
