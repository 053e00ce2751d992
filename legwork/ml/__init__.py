"""Delay models: preprocessing, training, evaluation and scoring with Spark MLlib."""
