"""Classification, regression, clustering and forecasting models trained on staged flights."""
