"""graphloom: load, mutate, analyse and export property graphs with Spark DataFrames.

A property graph here is a set of ordinary Spark tables: one per vertex label
``(id, props...)`` and one per edge label ``(src, dst, rank, props...)``.
Every operator is a function from DataFrames to DataFrames, so Catalyst plans,
prunes and pushes down the whole job; iterative graph algorithms run as a loop
of DataFrame rounds with lineage cut by ``checkpoint()``.

Subpackages:

* ``functions`` - column expressions: key parsing, id hashing, shards,
  property coercion, temporal parsing, literal escaping, S2 cells.
* ``sources`` - readers for files, catalog tables, JDBC, wide-column cell
  exports and resumable ranged extracts.
* ``operators`` - graph building, deduplication, mutations, batching and the
  graph algorithms.
* ``sinks`` - CSV/text result files, sharded bulk exports, statement scripts,
  delivery to a caller's sink, quarantine of rejected rows.
* ``streaming`` - message-stream decoding and micro-batch upserts.
* ``plans`` - whole jobs over a folder of landing tables: loads, change sets,
  algorithm runs and reports.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
