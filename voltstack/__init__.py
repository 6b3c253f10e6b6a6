"""voltstack: electricity, weather and country-statistics warehousing on Spark.

The package turns landed API payloads and staged series into a star-schema
warehouse: decoders for grid XML, weather JSON and JSON-stat cubes, energy and
weather preparation, indicator pivots with imputation, versioned dimensions,
as-of lookups, upserts and data-quality audits, all as DataFrame operations.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
