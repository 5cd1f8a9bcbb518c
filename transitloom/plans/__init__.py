"""End-to-end batch jobs that read input folders, apply the operators and write the results."""
