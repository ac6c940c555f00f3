"""The batch jobs.

A job is a function of a session and a data folder that returns a ``DataFrame``. Jobs that also write tables take
an ``output_dir``; without one, they work in a scratch folder on shared storage. Where SQL can state a job's
result, a ``.sql`` file of the same name lies beside its module, and the tests compare the two.
"""
