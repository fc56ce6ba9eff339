"""End-to-end jobs that read a data folder and compose the operators."""
