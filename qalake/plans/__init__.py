"""Query plans: silver, gold, serving, ranking and analysis jobs as DataFrame functions."""
