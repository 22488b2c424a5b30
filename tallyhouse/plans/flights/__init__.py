"""Flight punctuality: the status model, the cross-filtered report, and delay statistics."""
