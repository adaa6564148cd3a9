"""End-to-end jobs that read a folder of landed tables and return a result table."""
