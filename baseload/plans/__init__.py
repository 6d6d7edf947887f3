"""Ready-made queries: functions of a session and a folder of input tables, one package per topic.

They wire the operators and jobs to the standard periods in `inputs`. For other periods, services
or block sizes, call the operators directly. Queries that keep tables do so in a fresh location in
the shared scratch folder. The `.sql` files beside the queries state their results in plain SQL.
"""
