"""Feature engineering: application features, history aggregates and the feature matrix."""
