"""carelens: Spark analytics for care-facility property portfolios and their owners.

Subpackages:
- ``sources``: reading landed tables and payloads, writing versioned outputs.
- ``functions``: column expressions (guarded ratios, weighted means, display formats).
- ``operators``: reusable table operators (latest record, pattern matching, concentration, ranking).
- ``plans``: the analyses as DataFrame -> DataFrame functions.
- ``jobs``: entry points that open the landed tables in a folder and run one analysis.
- ``streaming``: continuous ingest of landed deficiency pages.
"""

__version__ = "0.1.0"
