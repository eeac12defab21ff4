"""NumPy helpers that run inside tasks for image processing and matrix multiplication, which Spark does not provide."""
