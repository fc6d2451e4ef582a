"""carelake: hospital analytics on Spark.

Raw clinical records (patients, encounters, conditions, medications, vital signs, notes and
claims) are cleansed into silver tables, combined into gold reporting tables and indicators,
evaluated as named measures over a star schema, monitored as a vital-sign stream, enriched
through a caller-supplied language model, turned into readmission features and models, and
audited for data quality. Every operator is a DataFrame -> DataFrame function; the jobs in
``carelake.plans`` wire them to tables read from a folder.
"""

__version__ = "0.1.0"
