"""End-to-end batch jobs: each reads its inputs, runs operators and writes its results."""
