"""Org chart analysis on employee-manager pairs: reporting chains, report counts and hierarchy errors."""
