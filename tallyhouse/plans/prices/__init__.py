"""Moving averages and golden cross detection for a long price series."""
