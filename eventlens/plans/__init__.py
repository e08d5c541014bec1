"""End-to-end analytics jobs.

Each module holds DataFrame-to-DataFrame jobs with the usual constants as
defaults, plus ``run_*`` entry points that read the feed tables from a folder,
run the job and optionally write the result table.
"""
