"""Spark jobs that extract facts from large collections of annual reports.

Operators take and return DataFrames: they select and cache filings, clean and
chunk their sections, pool and rank evidence per variable, parse model replies
and score extracted values against hand labels, for a whole corpus at once.
"""

__version__ = "0.1.0"
