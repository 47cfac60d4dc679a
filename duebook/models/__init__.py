"""Prediction and estimation models, with feature engineering in Spark and training in MLlib."""
