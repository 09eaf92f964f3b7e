"""strata: a layered (bronze, silver, gold) sales warehouse built on Spark.

Raw CRM and ERP extracts are loaded into bronze tables, cleansed and
conformed into silver tables with reusable DataFrame operators, and
published as a gold star schema (customer and product dimensions and a
sales fact).  Every step is a Spark DataFrame plan built from built-in
functions, so Catalyst and Tungsten choose the physical execution.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
