"""Graph models: NumPy forward and backward passes run inside Spark tasks, and the
named-tensor weight table."""
