"""End-to-end batch jobs that read inputs, transform them and write the results."""
