"""Analytics built on the validated matches and valuations."""
