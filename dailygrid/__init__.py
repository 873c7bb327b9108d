"""Dense product-by-day revenue reporting on Spark.

``dailygrid.plans.report.daily_revenue`` is the report; ``dailygrid.tasks`` runs
every job over a folder of stored tables.
"""
