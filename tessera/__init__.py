"""tessera: analytics jobs for price streams, battle-event patterns, access logs,
process mining, salary analysis, multi-criteria ranking, weak supervision, text
corpora and vector/raster tables, written on the Spark DataFrame API.

Every job is a plain function: DataFrame in, DataFrame out.  The ``plans``
package wires them to named tables; ``streaming`` holds the continuous forms.
"""

__all__ = ["session"]
