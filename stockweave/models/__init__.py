"""Models trained on historical warehouse data.

Each module fits a model, persists it as tables in a store, and scores from those tables, so the
same scoring function can be reused on new rows. Holdout metrics are written to ``model_metrics``.
"""
