"""labcube: antimicrobial-resistance surveillance counts on Spark.

Laboratory events arrive as entity-attribute-value rows.  The library maps
their coded values (organism, sample type, antibiotic result, ward) through
metadata crosswalks, counts them per target element, site, month and category
cell, and publishes the counts into an aggregate table with a keyed merge that
also creates missing monthly periods.

Layout:

* ``labcube.sources``    declared schemas, table loading, raw-file ingestion
* ``labcube.functions``  column expressions (month bounds, code tests)
* ``labcube.operators``  building blocks (value selection, crosswalks, cube)
* ``labcube.plans``      the named jobs: reports, checks, publishing
* ``labcube.streaming``  continuously maintained cubes and value validation
"""

from labcube.config import Config, DEFAULT_CONFIG

__all__ = ["Config", "DEFAULT_CONFIG"]
