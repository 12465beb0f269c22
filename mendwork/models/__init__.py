"""Spark ML models for planners, trained on earlier records and evaluated on later ones."""
