"""Column expressions shared by the models. All use built-in Spark functions, with no Python UDFs."""
