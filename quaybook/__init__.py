"""Post-sales analytics for commodity exporters, built on Apache Spark.

The package is layered; each layer depends only on those listed before it:

- ``functions``: Spark SQL expressions for parsing manually entered values.
- ``storage``: scratch tables, published releases and upsertable tables.
- ``relational``: skew-tolerant joins, rankings and aggregations.
- ``sources``: Parquet, CSV and workbook readers that normalize inputs to canonical schemas.
- ``operators``: business rules, implemented as DataFrame transformations.
- ``plans`` and ``streaming``: end-to-end jobs that validate their inputs and publish their outputs.
- ``queries``: predefined analyses over a directory of Parquet tables.
"""

__version__ = "0.1.0"
