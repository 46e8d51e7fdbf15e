"""Batch jobs that validate inputs, run the plans and write the outputs.

Each job writes to fixed paths under its output directory and leaves other files untouched. Rerunning
a job overwrites its previous outputs.
"""
