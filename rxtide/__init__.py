"""rxtide: Spark-native analytics for prescription-drug utilization data.

The package stages quarterly state claims, resolves product codes to molecules,
builds a quarterly star schema, measures price erosion after generic entry and
backtests demand forecasts for every state and molecule at once.

Modules:

- ``sources``: readers and writers for landed inputs and result zones.
- ``functions``: column expressions (lenient numbers, product keys, names, calendar).
- ``operators``: DataFrame -> DataFrame transformations, grouped by stage.
- ``plans``: jobs that wire operators to a folder of input tables.
- ``streaming``: continuous staging of arriving claims.
"""

__version__ = "0.1.0"
