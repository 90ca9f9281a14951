"""Feature engineering and selection. Transforms are fitted on one dataset and can be applied to others."""
