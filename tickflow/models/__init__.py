"""Retraining jobs. Each fits a model on Spark, saves it and scores with the saved model."""
