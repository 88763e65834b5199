"""Query building blocks shared across jobs, so that each registry concept is defined once."""
