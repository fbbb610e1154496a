"""Logical plans: table builders, warehouse jobs, audits and reports."""
