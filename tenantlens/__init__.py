"""tenantlens: product-usage and customer reporting for a multi-tenant
plant-annotation application, written as Spark DataFrame jobs.

Sub-packages:
  sources    -- declared source schemas, table catalogs, file and paged sources, sinks
  functions  -- Column builders (dates, payload fields, labels, formatting)
  operators  -- DataFrame -> DataFrame building blocks (hierarchy, logins, activity, objects)
  plans      -- the reports and jobs a data team runs, composed from operators
  streaming  -- Structured Streaming versions of the incremental counters
"""

__version__ = "0.1.0"
