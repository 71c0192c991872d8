"""mercato: retail sales, text and event analytics as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   - declared schemas, table readers and file sources/sinks
* ``functions`` - Column expressions shared by the operators (money, dates, text, quantiles)
* ``operators`` - ``DataFrame -> DataFrame`` transforms, one module per domain
* ``plans``     - runnable jobs that read a folder of tables and return a result DataFrame
* ``streaming`` - Structured Streaming sources, windowed aggregates and sinks
"""

__version__ = "0.1.0"
