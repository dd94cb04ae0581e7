"""End-to-end batch jobs. Each takes its inputs and paths as arguments and is safe to rerun."""
