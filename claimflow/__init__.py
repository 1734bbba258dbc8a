"""claimflow: a Spark-native health-insurance claims warehouse.

Landed claim, member and provider files become bronze tables (hashed, upserted
by business key), then a cleaned and enriched silver table, then monthly gold
marts.  Fraud rules, quality gates, reports, run-log analytics and an adapter
for patient-record exports sit on top.  Every operator is a DataFrame function,
so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
