"""pharmaflow: clinical and pharmacy analytics as Spark DataFrame jobs.

Subpackages:

* ``sources``   - declared schemas, table readers, delimited files, archives, workbooks, writers
* ``functions`` - Column-to-Column measures (BMI, dose units, MME, ids, fiscal periods, hashes)
* ``operators`` - reusable DataFrame-to-DataFrame operators (distributions, evaluation,
  reconciliation, encoding, sampling, prefix sums, models)
* ``plans``     - the analytic jobs of each use case, composed from the pieces above
* ``streaming`` - incremental versions of three jobs on Structured Streaming
"""

__version__ = "0.1.0"
