"""Recipes: the loan and churn jobs built from the generic operators.

Loan and churn column names appear only here.  Each job takes a Spark
session and the folder holding the input tables, and returns a DataFrame.
"""
