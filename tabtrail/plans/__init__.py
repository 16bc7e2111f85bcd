"""Pipeline jobs that validate inputs, write outputs and record run metadata."""
