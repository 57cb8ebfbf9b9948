"""Models trained on sales data, and metrics for evaluating them against their baselines."""
