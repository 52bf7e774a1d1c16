"""attrhouse: a Spark-native warehouse of historised client attributes.

Wide daily and monthly sources, listed in a source registry, are given
surrogate client keys, unpivoted into entity-attribute-value (EAV) rows and
kept as an overwrite table per report month (SCD Type 1) and an interval
history table (SCD Type 2), together with a source catalog, an attribute
catalog, a load log and a history of which attributes each source carries.

Subpackages:

* ``functions``  column expressions (value text, type labels, date checks)
* ``sources``    table and slice readers, Parquet writers, partition upserts
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      jobs over a folder of source tables, one per question
* ``streaming``  Structured Streaming loads of the same tables
"""

from attrhouse.model import Registry, SourceSpec

__all__ = ["Registry", "SourceSpec"]
