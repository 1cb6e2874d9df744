"""Spark jobs for a union's membership, payroll and survey data.

The package is organised the way a data team reads it:

* ``sources``   -- reading the delivered tables and text files, and the sinks
                   (catalog tables, CSV exports, JDBC loads, versioned snapshots).
* ``functions`` -- column expressions built from Spark's own functions
                   (whitespace, names, money, ids, phones, dates).
* ``operators`` -- reusable ``DataFrame -> DataFrame`` steps (joins, unions,
                   aggregates, checks, stratified selection, connected components).
* ``plans``     -- the jobs themselves, one module per area of work.
* ``streaming`` -- the incremental, restartable loaders.

Every job is a lazy Spark plan; nothing pulls row-level data to the driver.
"""

__version__ = "0.1.0"
