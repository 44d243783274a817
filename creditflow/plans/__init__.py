"""Multi-step plans: segmentation, the scorecard and its bundle, model training."""
