"""portolan: monthly freight statistics releases turned into clean reporting tables on Spark.

Sub-packages:

- ``functions``: column expressions (CSV fields, lenient integers, row keys);
- ``sources``: the landing log, landed CSV lines, code sheets, release archives
  and stored tables;
- ``operators``: reusable DataFrame operators (conforming, numbering, decoding,
  audits and reports);
- ``plans``: the whole jobs (consolidate, enrich and publish, refreshes) and the
  named reports over a folder of source tables;
- ``streaming``: the same jobs kept current while files and archives land.
"""
