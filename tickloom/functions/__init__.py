"""Formulas defined as Spark SQL expressions. Nothing here reads data or requires a SparkSession."""
