"""Price models: preprocessing, training, tuning, persistence, inference and explainability."""
