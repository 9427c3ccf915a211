"""trackwise: Spark jobs for triaging news articles and labelling a deal tracker.

Subpackages:
  functions  Column -> Column helpers (blanks, missing tokens, reply parsing, tags, maths)
  sources    readers and writers (CSV, XLSX workbooks, tables by extension)
  operators  DataFrame -> DataFrame building blocks
  plans      end-to-end jobs that read a data folder and write their outputs
  streaming  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
