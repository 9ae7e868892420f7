"""Named jobs: each a function of ``(spark, data_dir)`` returning a DataFrame.

* :mod:`~tallyho.plans.survey` - cleaning, frequencies, crosstabs, significance,
  histograms and chart data over the survey submissions and codebook;
* :mod:`~tallyho.plans.admissions` - cohort reports per area, city and college,
  funnels, trends, shares, feed ingestion and snapshots;
* :mod:`~tallyho.plans.exports` - tidying of spreadsheet and survey-vendor
  exports, the evaluation-workbook crawl, mail merge and file routing;
* :mod:`~tallyho.plans.comments` - comment numbering and batching, the
  model-reply audit, label logs, model coding and topic discovery.

Jobs that write output take an ``out_dir``; without one they write under a
fresh folder in the session's checkpoint folder.
"""
