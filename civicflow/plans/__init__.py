"""Plans: the request pipeline's layers as DataFrame transformations.

``silver`` cleans raw pages, ``gold`` builds the aggregate tables,
``serving`` answers dashboard requests from Gold, ``audits`` reconciles
every stage, ``changes`` folds the change feed into request state,
``requests_log`` replays the dashboard's request log, ``ingest_audit``
profiles what the scan landed, and ``analytics`` holds further reports
over Silver.
"""
