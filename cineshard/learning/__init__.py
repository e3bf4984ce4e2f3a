"""Machine learning models trained on ratings, tags and box office revenue.

Each model is persisted as warehouse tables, so it can score without retraining.
"""
