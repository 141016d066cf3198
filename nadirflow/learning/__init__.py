"""Models fitted to the position history: orbits, forecasts, classifiers and clusters."""
