"""A PySpark data warehouse for electric vehicle fleet quality and safety analytics."""
