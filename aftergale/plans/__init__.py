"""Pipeline jobs that apply operators to input tables and write results and data quality reports."""
