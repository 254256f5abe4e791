"""Registry and document-intake jobs on Spark DataFrames.

Sub-packages:
  functions  column expressions for cleaning and checking registry text
  operators  DataFrame -> DataFrame steps (load, validate, change, search, merge, intake)
  sources    readers for CSV, JSON import files, mail folders and snapshots
  sinks      exports and the versioned registry snapshot store
  plans      end-to-end jobs over a folder of input tables
  streaming  Structured Streaming versions of the change feed and the intake mailbox
"""
