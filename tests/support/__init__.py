"""What the tests share: builders of small inputs, comparisons and simulated stops."""
