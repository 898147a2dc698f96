"""fieldkpi: field-force sales analytics on Spark.

Cleans and validates a monthly pharmaceutical sales star schema (doctors,
territories, products, prescriptions, competitor prescriptions, sales calls,
marketing spend) and computes the KPI views, rankings, diagnostics,
opportunity sizing and BI measures over it as DataFrame plans.
"""
