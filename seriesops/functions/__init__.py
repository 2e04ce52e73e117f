"""Column-level building blocks shared by the operators: time, text and number helpers."""
