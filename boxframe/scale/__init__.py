"""DataFrame utilities that balance work across tasks when keys are skewed."""
