"""DataFrame -> DataFrame building blocks.

* :mod:`~tallyho.operators.tabulate` - weighted frequencies, option shares,
  crosstab cell tables and their display and chart forms, batteries;
* :mod:`~tallyho.operators.stats` - chi-square tests, adjusted residuals,
  histograms and summaries;
* :mod:`~tallyho.operators.windows` - numbering, batching, fill-down, row shares;
* :mod:`~tallyho.operators.prep` - membership, recodes, lookups, dummies;
* :mod:`~tallyho.operators.reshape` - unpivot, pivot, splitting, ordering, stacking;
* :mod:`~tallyho.operators.coding` - reading and auditing model replies;
* :mod:`~tallyho.operators.models` - model calls on the executors.
"""
