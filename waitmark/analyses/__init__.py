"""Analytical queries over the warehouse, grouped by subject.

Each analysis takes a SparkSession and a warehouse path, and returns a DataFrame. Unless its docstring says
otherwise, a mean is the unweighted mean of wait records, ignores nulls and is rounded half away from zero to
one decimal. "Wait" is a record's 90th-percentile wait in days, and "compliance" is its percentage of patients
treated within the target.

Wait records are pre-aggregated before the join to the hospital dimension to avoid skew: even a hospital with a
third of all records contributes only one row per group to the join.
"""
