"""tarmac: air-traffic and baby-names analytics on Spark DataFrames.

The library loads flight, airport and baby-name tables, enriches the flight
fact table with airport details in two roles, builds ranked traffic reports,
parses coordinate text into numbers, validates and de-duplicates input, and
trains and evaluates a logistic-regression classifier with MLlib.

Every operator is a plain function over ``DataFrame`` and ``Column`` objects,
so Catalyst sees one declarative plan per job.
"""

__version__ = "0.1.0"
