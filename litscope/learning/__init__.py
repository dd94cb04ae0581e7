"""Machine learning and approximate algorithms, evaluated with quality metrics."""
