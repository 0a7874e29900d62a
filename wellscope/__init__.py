"""wellscope: Spark-native analytics for longitudinal questionnaires and labelled posts.

The package is organised by role:

* ``sources``   - table readers, upload decoding and table sinks;
* ``functions`` - column-expression builders (text rules, lexicon lookups, hashing);
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, scoring, sampling,
  clustering, metrics, models, explanations, analytics, profiling);
* ``plans``     - named jobs that read a folder of tables and return a result DataFrame;
* ``streaming`` - Structured Streaming jobs (ingest, running counts, scoring).
"""

__version__ = "0.1.0"
