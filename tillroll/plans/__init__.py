"""DataFrame plans for the fifteen site reports and their shared aggregates."""
