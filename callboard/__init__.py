"""callboard: contact-centre workforce reporting on Spark.

Turns call logs, dialer outcome counts, time-in-state exports and printed
payroll timecards into per-agent scorecards and the audits around them, as
DataFrame jobs that run the same on one machine or a cluster.
"""

__version__ = "0.1.0"
