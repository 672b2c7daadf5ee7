"""The analyses: one module per domain.

Each module offers plain functions from DataFrames to a lazy DataFrame, and a
``run_<name>(spark, base_dir)`` job per analysis that reads the input tables
from ``base_dir`` with their declared schemas and applies the analysis with its
default parameters.

* ``clickstream``    KPIs, counts, audits, per-user reports, the BI extract
* ``customers``      RFM features, value concentration, buyer mix, time to purchase
* ``forecast``       buyer revenue forecast and its held-out accuracy
* ``cohorts``        cohort LTV, retention, cohort rows, onboarding pivot
* ``funnels``        funnel flags, closed funnel, channels, landing pages, engagement
* ``weekly``         weekly measures and the weekly dashboard
* ``marketing``      campaign tags, URL parameters, ad performance, backfill
* ``campaigns``      ad spend against shop revenue, trailing weeks
* ``revenue``        the MRR ledger and payment analyses
* ``ledger_refresh`` idempotent merge of payment batches into a stored ledger
* ``retail``         transaction preparation, profiles and sales rankings
"""
